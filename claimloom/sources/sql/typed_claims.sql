-- The claims file with its stored types, uncleaned.
-- uses: raw_records
SELECT row_no, record_id AS claim_id,
    cell['patient_id'].txt AS patient_id,
    cell['drug_id'].txt AS drug_id,
    cell['prescriber_id'].txt AS prescriber_id,
    cell['payer_id'].txt AS payer_id,
    cell['service_date'].dt AS service_date,
    cell['claim_status'].txt AS claim_status,
    cell['billed_amount_usd'].num AS billed_amount_usd,
    cell['paid_amount_usd'].num AS paid_amount_usd,
    cell['patient_copay_usd'].num AS patient_copay_usd,
    cell['diagnosis_code'].txt AS diagnosis_code,
    cell['denial_reason'].txt AS denial_reason,
    cell['days_supply'].num::SMALLINT AS days_supply,
    cell['quantity_dispensed'].num::SMALLINT AS quantity_dispensed
FROM raw_records WHERE table_name = 'raw_claims'
