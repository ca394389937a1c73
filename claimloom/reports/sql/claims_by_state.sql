SELECT state,
    count(*) AS total_claims,
    count(DISTINCT patient_id) AS unique_patients,
    sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid_usd,
    ((sum(paid_amount_usd) FILTER (claim_status = 'Approved') * 1000)::BIGINT
        // nullif(count(*) FILTER (claim_status = 'Approved'), 0) * 0.001)::DECIMAL(20, 2)
        AS avg_claim_value,
    (count(*) FILTER (claim_status = 'Denied') * 100000 // count(*) * 0.001)::DECIMAL(20, 2)
        AS denial_rate_pct
FROM claims JOIN patients USING (patient_id)
GROUP BY state
