WITH aged AS (
    SELECT payer_id, billed_amount_usd, (SELECT max(service_date) FROM claims) - service_date AS age
    FROM claims WHERE claim_status = 'Pending'
), bands AS (
    SELECT payer_id, list_max([b FOR b IN [0, 31, 61, 91, 181] IF b <= age]) AS min_age_days,
        count(*) AS pending_claims, sum(billed_amount_usd)::DECIMAL(20, 2) AS billed_usd,
        max(age)::INTEGER AS oldest_days
    FROM aged GROUP BY 1, 2
)
SELECT *,
    ((billed_usd * 10000000)::HUGEINT
        // nullif(sum(billed_usd) OVER (PARTITION BY payer_id) * 100, 0)::HUGEINT * 0.001)
        ::DECIMAL(20, 2) AS share_of_payer_pct
FROM bands
