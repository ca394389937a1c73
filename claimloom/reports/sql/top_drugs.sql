WITH per_drug AS (
    SELECT drug_id, brand_name, generic_name, therapy_area, manufacturer,
        count(*) AS total_claims,
        count(*) FILTER (claim_status = 'Approved') AS approved_claims,
        sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid_usd,
        sum(paid_amount_usd) FILTER (claim_status = 'Approved') AS approved_paid
    FROM claims JOIN drugs USING (drug_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (approved_paid),
    ((approved_paid * 1000)::BIGINT // nullif(approved_claims, 0) * 0.001)::DECIMAL(20, 2)
        AS avg_paid_per_claim,
    ((total_paid_usd * 10000000)::HUGEINT
        // nullif(sum(total_paid_usd) OVER () * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2)
        AS pct_of_total_spend
FROM per_drug
ORDER BY total_paid_usd DESC, drug_id LIMIT 10
