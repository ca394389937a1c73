SELECT date_trunc('month', service_date)::DATE AS month, therapy_area,
    count(*) AS claim_count,
    sum(billed_amount_usd)::DECIMAL(20, 2) AS total_billed,
    sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid,
    ((total_billed * 1000)::BIGINT // claim_count * 0.001)::DECIMAL(20, 2) AS avg_claim_value
FROM claims JOIN drugs USING (drug_id)
GROUP BY 1, 2
