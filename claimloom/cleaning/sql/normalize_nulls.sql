-- uses: raw_cells
PIVOT (SELECT row_no, column_name, txt FROM raw_cells WHERE table_name = 'raw_claims')
ON column_name IN (
    'claim_id', 'patient_id', 'drug_id', 'prescriber_id', 'payer_id', 'service_date',
    'claim_status', 'billed_amount_usd', 'paid_amount_usd', 'patient_copay_usd', 'diagnosis_code',
    'denial_reason', 'days_supply', 'quantity_dispensed'
) USING max(txt)
