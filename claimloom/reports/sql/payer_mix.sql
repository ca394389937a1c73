-- uses: clean_payers
SELECT payer_id, payer_name, payer_type,
    count(*) AS total_claims,
    sum(billed_amount_usd)::DECIMAL(20, 2) AS total_billed,
    sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid,
    ((sum(patient_copay_usd) FILTER (claim_status = 'Approved') * 1000)::BIGINT
        // nullif(count(*) FILTER (claim_status = 'Approved'), 0) * 0.001)::DECIMAL(20, 2)
        AS avg_copay,
    (count(*) FILTER (claim_status = 'Denied') * 100000 // count(*) * 0.001)::DECIMAL(20, 2)
        AS denial_rate_pct
FROM claims JOIN clean_payers USING (payer_id)
GROUP BY 1, 2, 3
