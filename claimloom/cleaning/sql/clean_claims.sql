-- uses: first_records, typed_claims
SELECT typed.* REPLACE (
    cell['claim_status'].stripped AS claim_status,
    if(cell['billed_amount_usd'].problem <> 'oversized', 0, billed_amount_usd)::DECIMAL(10, 2)
        AS billed_amount_usd,
    if(cell['paid_amount_usd'].problem <> 'oversized', 0, paid_amount_usd)::DECIMAL(10, 2)
        AS paid_amount_usd,
    if(cell['patient_copay_usd'].problem <> 'oversized', 0, patient_copay_usd)::DECIMAL(10, 2)
        AS patient_copay_usd,
    coalesce(denial_reason, if(cell['claim_status'].stripped = 'Denied', 'Unspecified', NULL))
        AS denial_reason,
    if(days_supply IN (60, 90), days_supply, 30)::SMALLINT AS days_supply,
    if(cell['quantity_dispensed'].problem <> 'oversized', 1, quantity_dispensed)::SMALLINT
        AS quantity_dispensed
)
FROM typed_claims AS typed JOIN first_records AS record ON typed.row_no = record.row_no
WHERE table_name = 'raw_claims' AND rejection IS NULL
