-- uses: supply_spans
SELECT patient_id, drug_id, count(*) AS fill_count, min(service_date) AS first_fill_date,
    max(period_stops - service_date)::INTEGER AS period_days,
    sum(greatest(least(stops, period_stops) - starts, 0))::INTEGER AS covered_days,
    (covered_days::BIGINT * 100000 // period_days * 0.001)::DECIMAL(20, 2) AS covered_pct,
    max(gap)::INTEGER AS longest_gap_days
FROM supply_spans GROUP BY 1, 2
