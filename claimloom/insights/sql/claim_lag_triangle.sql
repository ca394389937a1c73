WITH cells AS (
    SELECT date_trunc('month', service_date)::DATE AS service_month,
        datediff('month', service_date, created_at)::INTEGER AS lag_months,
        count(*) AS claim_count, sum(paid_amount_usd)::DECIMAL(20, 2) AS paid_usd
    FROM claims WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT *,
    (sum(paid_usd) OVER (PARTITION BY service_month ORDER BY lag_months))::DECIMAL(20, 2)
        AS paid_so_far_usd,
    ((paid_so_far_usd * 10000000)::HUGEINT
        // nullif(sum(paid_usd) OVER (PARTITION BY service_month) * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(20, 2) AS completion_pct
FROM cells
