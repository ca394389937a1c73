-- uses: patient_refills
SELECT therapy_area, count(*) AS patient_count,
    (sum(total_fills) * 1000 // count(*) * 0.001)::DECIMAL(20, 2) AS avg_fills_per_patient,
    (sum(max_refill_num) * 1000 // nullif(count(max_refill_num), 0) * 0.001)::DECIMAL(20, 2)
        AS avg_max_refill,
    ((sum(total_paid) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(20, 2)
        AS avg_total_paid_per_patient,
    count(*) FILTER (total_fills >= 3) AS adherent_patients,
    (adherent_patients * 100000 // count(*) * 0.001)::DECIMAL(20, 2) AS adherence_rate_pct
FROM patient_refills GROUP BY therapy_area
