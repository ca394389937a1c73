WITH spend AS (
    SELECT year(service_date)::INTEGER AS year, patient_id, count(*) AS total_claims,
        sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid_usd
    FROM claims GROUP BY ALL
)
SELECT year, patient_id, row_number() OVER ranking AS spend_rank, total_claims, total_paid_usd,
    ((sum(total_paid_usd) OVER ranking * 10000000)::HUGEINT
        // nullif(sum(total_paid_usd) OVER (PARTITION BY year) * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(20, 2) AS cumulative_share_pct
FROM spend WINDOW ranking AS (PARTITION BY year ORDER BY total_paid_usd DESC, patient_id)
QUALIFY spend_rank <= ceil(count(*) OVER (PARTITION BY year) / 100)
