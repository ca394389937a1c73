-- uses: raw_cells
WITH known AS (
    SELECT column_name, txt FROM raw_cells WHERE kind = 'id'
    UNION SELECT 'drug_id', drug_id FROM drugs
    UNION SELECT 'prescriber_id', prescriber_id FROM prescribers
    UNION SELECT 'patient_id', patient_id FROM patients
    UNION SELECT 'claim_id', claim_id FROM claims
)
SELECT table_name, row_no, record_id, column_name, txt AS parent_id
FROM raw_cells ANTI JOIN known USING (column_name, txt)
WHERE kind = 'text' AND suffix(column_name, '_id') AND txt IS NOT NULL
