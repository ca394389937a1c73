-- uses: first_records
SELECT row_no, record_id AS patient_id,
    cell['gender'].stripped AS gender,
    cell['age'].num::SMALLINT AS age,
    upper(cell['state'].stripped) AS state,
    cell['insurance_type'].stripped AS insurance_type,
    cell['enrollment_date'].dt AS enrollment_date,
    true AS is_active
FROM first_records WHERE table_name = 'raw_patients' AND rejection IS NULL
