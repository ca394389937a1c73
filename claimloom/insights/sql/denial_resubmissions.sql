SELECT denied.claim_id, denied.patient_id, denied.drug_id, denied.denial_reason,
    approved.claim_id AS approved_claim_id,
    (approved.service_date - denied.service_date)::INTEGER AS days_to_approval,
    approved.paid_amount_usd
FROM claims AS denied
LEFT JOIN claims AS approved ON approved.claim_status = 'Approved'
    AND approved.patient_id = denied.patient_id AND approved.drug_id = denied.drug_id
    AND approved.service_date BETWEEN denied.service_date AND denied.service_date + 30
WHERE denied.claim_status = 'Denied'
QUALIFY row_number() OVER (
    PARTITION BY denied.claim_id ORDER BY approved.service_date, approved.claim_id
) = 1
