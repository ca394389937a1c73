SELECT claim_id, patient_id, drug_id, service_date, paid_amount_usd,
    first_value(claim_id) OVER (fill ORDER BY created_at NULLS LAST, claim_id) AS original_claim_id,
    count(*) OVER fill AS group_size
FROM claims WHERE claim_status = 'Approved'
WINDOW fill AS (PARTITION BY patient_id, drug_id, service_date)
QUALIFY claim_id <> original_claim_id
