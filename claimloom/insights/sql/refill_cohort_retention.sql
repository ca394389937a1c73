-- uses: fills
WITH dated AS (
    SELECT *, date_trunc('month', min(service_date) OVER (PARTITION BY patient_id, therapy_area))
        ::DATE AS cohort_month
    FROM fills
), cohorts AS (
    SELECT therapy_area, cohort_month, count(DISTINCT patient_id) AS cohort_size
    FROM dated GROUP BY ALL
)
SELECT therapy_area, cohort_month,
    datediff('month', cohort_month, service_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT patient_id) AS active_patients,
    (active_patients * 100000 // cohort_size * 0.001)::DECIMAL(20, 2) AS retention_pct
FROM dated JOIN cohorts USING (therapy_area, cohort_month)
GROUP BY 1, 2, 3, 4
