-- uses: upsert_claims
SELECT year(service_date)::INTEGER AS year, quarter(service_date)::INTEGER AS quarter,
    count(*) FILTER (NOT is_after) AS claims_before,
    count(*) FILTER (is_after) AS claims_after,
    coalesce(sum(paid_amount_usd) FILTER (NOT is_after), 0)::DECIMAL(20, 2) AS paid_before,
    coalesce(sum(paid_amount_usd) FILTER (is_after), 0)::DECIMAL(20, 2) AS paid_after,
    (paid_after - paid_before)::DECIMAL(20, 2) AS paid_change
FROM (SELECT *, false AS is_after FROM claims UNION ALL SELECT *, true FROM upsert_claims)
WHERE service_date IS NOT NULL
GROUP BY 1, 2
