-- Quotients are cut at three places in integer arithmetic, which makes their rounding exact.
SELECT count(*) AS total_claims,
    count(*) FILTER (claim_status = 'Approved') AS approved_claims,
    count(*) FILTER (claim_status = 'Denied') AS denied_claims,
    count(*) FILTER (claim_status = 'Pending') AS pending_claims,
    (approved_claims * 100000 // nullif(total_claims, 0) * 0.001)::DECIMAL(20, 2)
        AS approval_rate_pct,
    sum(billed_amount_usd)::DECIMAL(20, 2) AS total_billed_usd,
    sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid_usd,
    ((sum(patient_copay_usd) FILTER (claim_status = 'Approved') * 1000)::BIGINT
        // nullif(approved_claims, 0) * 0.001)::DECIMAL(20, 2) AS avg_patient_copay_usd,
    ((total_paid_usd * 10000000)::HUGEINT
        // nullif(total_billed_usd * 100, 0)::HUGEINT * 0.001)::DECIMAL(20, 2) AS payment_ratio_pct
FROM claims
