WITH quarters AS (
    SELECT year(service_date)::INTEGER AS year, quarter(service_date)::INTEGER AS quarter,
        count(*) AS total_claims,
        count(*) FILTER (claim_status = 'Approved') AS approved_claims,
        sum(billed_amount_usd)::DECIMAL(20, 2) AS total_billed,
        sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid
    FROM claims GROUP BY ALL
)
SELECT *,
    (total_paid - lag(total_paid) OVER (ORDER BY year, quarter))::DECIMAL(20, 2) AS qoq_spend_change
FROM quarters
