-- The columns of the six delivered files, with their stored type and constraints.
SELECT * FROM (VALUES
    ('raw_payers', 'payer_id', 'id', 10, true),
    ('raw_payers', 'payer_name', 'text', 100, true),
    ('raw_payers', 'payer_type', 'text', 30, true),
    ('raw_drugs', 'drug_id', 'id', 10, true),
    ('raw_drugs', 'brand_name', 'text', 100, true),
    ('raw_drugs', 'generic_name', 'text', 100, true),
    ('raw_drugs', 'therapy_area', 'text', 60, true),
    ('raw_drugs', 'manufacturer', 'text', 100, true),
    ('raw_drugs', 'avg_monthly_cost_usd', 'money', NULL, true),
    ('raw_prescribers', 'prescriber_id', 'id', 10, true),
    ('raw_prescribers', 'specialty', 'text', 80, true),
    ('raw_prescribers', 'state', 'text', 2, true),
    ('raw_prescribers', 'npi', 'text', 10, true),
    ('raw_patients', 'patient_id', 'id', 10, true),
    ('raw_patients', 'gender', 'text', 6, false),
    ('raw_patients', 'age', 'smallint', NULL, false),
    ('raw_patients', 'state', 'text', 2, true),
    ('raw_patients', 'insurance_type', 'text', 20, true),
    ('raw_patients', 'enrollment_date', 'date', NULL, true),
    ('raw_claims', 'claim_id', 'id', 12, true),
    ('raw_claims', 'patient_id', 'text', 10, true),
    ('raw_claims', 'drug_id', 'text', 10, true),
    ('raw_claims', 'prescriber_id', 'text', 10, true),
    ('raw_claims', 'payer_id', 'text', 10, true),
    ('raw_claims', 'service_date', 'date', NULL, true),
    ('raw_claims', 'claim_status', 'text', 20, true),
    ('raw_claims', 'billed_amount_usd', 'money', NULL, true),
    ('raw_claims', 'paid_amount_usd', 'money', NULL, true),
    ('raw_claims', 'patient_copay_usd', 'money', NULL, true),
    ('raw_claims', 'diagnosis_code', 'text', 10, false),
    ('raw_claims', 'denial_reason', 'text', 100, false),
    ('raw_claims', 'days_supply', 'smallint', NULL, false),
    ('raw_claims', 'quantity_dispensed', 'smallint', NULL, false),
    ('raw_dispensing', 'dispense_id', 'id', 12, true),
    ('raw_dispensing', 'claim_id', 'text', 12, true),
    ('raw_dispensing', 'dispense_date', 'date', NULL, true),
    ('raw_dispensing', 'ship_date', 'date', NULL, false),
    ('raw_dispensing', 'delivery_date', 'date', NULL, false),
    ('raw_dispensing', 'delivery_method', 'text', 40, true),
    ('raw_dispensing', 'pharmacist_notes', 'text', NULL, false),
    ('raw_dispensing', 'refill_number', 'smallint', NULL, false),
    ('raw_dispensing', 'days_to_ship', 'smallint', NULL, false),
    ('raw_dispensing', 'days_to_deliver', 'smallint', NULL, false)
) AS listed(table_name, column_name, kind, max_length, required)
