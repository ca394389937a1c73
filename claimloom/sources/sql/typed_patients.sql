-- The patient file with its stored types, uncleaned.
-- uses: raw_records
SELECT row_no, record_id AS patient_id,
    cell['gender'].txt AS gender,
    cell['age'].num::SMALLINT AS age,
    cell['state'].txt AS state,
    cell['insurance_type'].txt AS insurance_type,
    cell['enrollment_date'].dt AS enrollment_date
FROM raw_records WHERE table_name = 'raw_patients'
