-- uses: typed_patients
SELECT *, true AS is_active, TIMESTAMP '2025-07-01' AS created_at FROM typed_patients
