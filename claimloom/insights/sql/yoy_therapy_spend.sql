WITH quarters AS (
    SELECT therapy_area, year(service_date)::INTEGER AS year,
        quarter(service_date)::INTEGER AS quarter,
        sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid
    FROM claims JOIN drugs USING (drug_id) GROUP BY ALL
)
SELECT q.*, earlier.total_paid AS prior_year_paid,
    (q.total_paid - earlier.total_paid)::DECIMAL(20, 2) AS yoy_change,
    ((yoy_change * 10000000)::HUGEINT
        // nullif(prior_year_paid * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS yoy_change_pct,
    (sum(q.total_paid) OVER (PARTITION BY q.therapy_area, q.year ORDER BY q.quarter))
        ::DECIMAL(20, 2) AS ytd_paid
FROM quarters AS q
LEFT JOIN quarters AS earlier ON earlier.therapy_area = q.therapy_area
    AND earlier.year = q.year - 1 AND earlier.quarter = q.quarter
