-- uses: shown_claims, typed_patients
SELECT insurance_type, count(*) AS patient_count
FROM (
    SELECT * FROM typed_patients WHERE patient_id IN (SELECT patient_id FROM shown_claims)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY row_no) = 1
)
WHERE insurance_type IS NOT NULL GROUP BY ALL
