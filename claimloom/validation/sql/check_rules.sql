-- uses: raw_cells, raw_records
SELECT table_name, row_no, raw_cells.record_id, column_name
FROM raw_cells JOIN raw_records USING (table_name, row_no)
WHERE NOT CASE column_name
    WHEN 'payer_type' THEN txt IN ('Commercial', 'Government', 'Managed Medicaid')
    WHEN 'avg_monthly_cost_usd' THEN num > 0
    WHEN 'gender' THEN txt IN ('M', 'F', 'Other')
    WHEN 'age' THEN num BETWEEN 0 AND 120
    WHEN 'insurance_type' THEN txt IN ('Commercial', 'Medicare', 'Medicaid')
    WHEN 'claim_status' THEN txt IN ('Approved', 'Denied', 'Pending', 'Reversed')
    WHEN 'billed_amount_usd' THEN num >= 0
    WHEN 'paid_amount_usd' THEN num >= 0
    WHEN 'patient_copay_usd' THEN num >= 0
    WHEN 'refill_number' THEN num >= 0
    WHEN 'days_supply' THEN num IN (30, 60, 90)
    WHEN 'quantity_dispensed' THEN num > 0
    WHEN 'denial_reason' THEN txt IS NOT NULL OR cell['claim_status'].txt <> 'Denied'
    WHEN 'ship_date' THEN dt >= cell['dispense_date'].dt
    WHEN 'delivery_date' THEN dt >= cell['ship_date'].dt
END
