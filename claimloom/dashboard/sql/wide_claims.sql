-- The wide view, with the row numbers of the matched records in `matched_rows`.
-- uses: typed_claims, typed_drugs, typed_patients, typed_payers, typed_prescribers
SELECT c.*, brand_name, generic_name, therapy_area, manufacturer, avg_monthly_cost_usd,
    gender, age, pt.state, insurance_type, enrollment_date, payer_name, payer_type,
    specialty, pr.state AS state_pr, npi,
    date_trunc('month', service_date)::DATE AS month,
    date_trunc('quarter', service_date)::DATE AS quarter,
    year(service_date)::INTEGER AS year,
    [d.row_no, pt.row_no, py.row_no, pr.row_no] AS matched_rows
FROM typed_claims AS c
LEFT JOIN typed_drugs AS d ON c.drug_id = d.drug_id
LEFT JOIN typed_patients AS pt ON c.patient_id = pt.patient_id
LEFT JOIN typed_payers AS py ON c.payer_id = py.payer_id
LEFT JOIN typed_prescribers AS pr ON c.prescriber_id = pr.prescriber_id
