WITH chilled AS (
    SELECT date_trunc('month', dispense_date)::DATE AS month, delivery_method, claim_id,
        delivery_date, days_to_deliver, paid_amount_usd
    FROM dispensing_events JOIN claims USING (claim_id) JOIN drugs USING (drug_id)
    WHERE is_cold_chain
), late_value AS (
    SELECT month, delivery_method, sum(paid_amount_usd) AS paid
    FROM (
        SELECT DISTINCT month, delivery_method, claim_id, paid_amount_usd
        FROM chilled WHERE days_to_deliver > 7
    ) GROUP BY ALL
)
SELECT month, delivery_method, count(*) AS dispense_count,
    count(*) FILTER (delivery_date IS NULL) AS undelivered,
    count(*) FILTER (days_to_deliver > 7) AS late_deliveries,
    (late_deliveries * 100000 // count(*) * 0.001)::DECIMAL(20, 2) AS late_rate_pct,
    list(days_to_deliver ORDER BY days_to_deliver NULLS LAST)
        [(9 * count(days_to_deliver) + 9) // 10]::INTEGER AS p90_days,
    coalesce(max(paid), 0)::DECIMAL(20, 2) AS late_paid_usd
FROM chilled LEFT JOIN late_value USING (month, delivery_method)
GROUP BY 1, 2
