-- uses: clean_patients
SELECT * FROM patients ANTI JOIN clean_patients USING (patient_id)
UNION ALL
SELECT sent.* EXCLUDE (row_no),
    if(stored.patient_id IS NULL, TIMESTAMP '2025-07-01', stored.created_at)
FROM clean_patients AS sent LEFT JOIN patients AS stored ON sent.patient_id = stored.patient_id
WHERE sent.patient_id IS NOT NULL
