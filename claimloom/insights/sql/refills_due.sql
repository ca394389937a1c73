-- uses: supply_spans
SELECT patient_id, drug_id, count(*) AS fill_count, max(service_date) AS last_fill_date,
    max(stops) AS runs_out_date, max(stops - period_stops + 1)::INTEGER AS days_left
FROM supply_spans GROUP BY 1, 2 HAVING days_left BETWEEN -60 AND 7
