-- The cleaned rows that meet every constraint which needs no other row.
-- uses: raw_cells, clean_payers, clean_drugs, clean_prescribers, clean_patients
-- uses: clean_claims, clean_dispensing
WITH within_limits AS (
    SELECT 'raw_payers' AS table_name, row_no FROM clean_payers
    WHERE length(rtrim(payer_id, ' ')) <= 10 AND length(rtrim(payer_name, ' ')) <= 100
    UNION ALL
    SELECT 'raw_drugs', row_no FROM clean_drugs
    WHERE length(rtrim(drug_id, ' ')) <= 10 AND length(rtrim(brand_name, ' ')) <= 100
        AND length(rtrim(generic_name, ' ')) <= 100 AND length(rtrim(therapy_area, ' ')) <= 60
        AND length(rtrim(manufacturer, ' ')) <= 100
    UNION ALL
    SELECT 'raw_prescribers', row_no FROM clean_prescribers
    WHERE length(rtrim(prescriber_id, ' ')) <= 10 AND length(npi) <= 10
        AND length(specialty) <= 80 AND length(state) <= 2
    UNION ALL
    SELECT 'raw_patients', row_no FROM clean_patients
    WHERE length(rtrim(patient_id, ' ')) <= 10 AND coalesce(age, 0) BETWEEN 0 AND 120
        AND length(state) <= 2 AND enrollment_date IS NOT NULL
    UNION ALL
    SELECT 'raw_claims', row_no FROM clean_claims
    WHERE length(rtrim(claim_id, ' ')) <= 12 AND length(rtrim(patient_id, ' ')) <= 10
        AND length(rtrim(drug_id, ' ')) <= 10 AND length(rtrim(prescriber_id, ' ')) <= 10
        AND length(rtrim(payer_id, ' ')) <= 10 AND service_date IS NOT NULL
        AND billed_amount_usd >= 0 AND paid_amount_usd >= 0 AND patient_copay_usd >= 0
        AND length(rtrim(coalesce(diagnosis_code, ''), ' ')) <= 10
        AND length(rtrim(coalesce(denial_reason, ''), ' ')) <= 100 AND quantity_dispensed > 0
    UNION ALL
    SELECT 'raw_dispensing', row_no FROM clean_dispensing
    WHERE length(rtrim(dispense_id, ' ')) <= 12 AND length(rtrim(claim_id, ' ')) <= 12
        AND dispense_date IS NOT NULL AND length(rtrim(delivery_method, ' ')) <= 40
        AND refill_number >= 0 AND coalesce(ship_date >= dispense_date, true)
        AND coalesce(delivery_date >= ship_date, true)
)
SELECT * FROM within_limits
EXCEPT SELECT table_name, row_no FROM raw_cells
WHERE problem = 'oversized' AND column_name <> 'days_supply'
