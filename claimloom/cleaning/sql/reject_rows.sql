-- uses: patient_texts, raw_records
SELECT * FROM patient_texts WHERE row_no IN (
    SELECT row_no FROM raw_records
    WHERE table_name = 'raw_patients' AND cell['gender'].stripped IN ('M', 'F', 'Other')
        AND cell['insurance_type'].stripped IN ('Commercial', 'Medicare', 'Medicaid')
)
