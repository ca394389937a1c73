-- uses: enrich_claims
SELECT * FROM enrich_claims
WHERE year IN (2024, 2025)
    AND therapy_area IN ('Autoimmune', 'Solid Tumors', 'Blood Disorders')
    AND payer_type IN ('Commercial', 'Government')
    AND claim_status IN ('Approved', 'Denied')
