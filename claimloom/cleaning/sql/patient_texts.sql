-- The patient file as text, with missing values as null.
-- uses: raw_cells
PIVOT (SELECT row_no, column_name, txt FROM raw_cells WHERE table_name = 'raw_patients')
ON column_name IN ('patient_id', 'gender', 'age', 'state', 'insurance_type', 'enrollment_date')
USING max(txt)
