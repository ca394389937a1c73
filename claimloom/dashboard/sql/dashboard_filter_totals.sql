-- uses: shown_claims
SELECT grouping(year, therapy_area, payer_type, claim_status)::INTEGER AS rolled_up,
    year, therapy_area, payer_type, claim_status,
    count(*) AS total, count(DISTINCT patient_id) AS unique_patients,
    coalesce(sum(billed_amount_usd), 0)::DECIMAL(20, 2) AS total_billed,
    coalesce(sum(paid_amount_usd), 0)::DECIMAL(20, 2) AS total_paid
FROM shown_claims
GROUP BY CUBE (year, therapy_area, payer_type, claim_status) HAVING count(*) > 0
