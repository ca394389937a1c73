-- uses: first_records, typed_drugs
SELECT *, 4::SMALLINT AS formulary_tier, true AS requires_prior_auth,
    coalesce(brand_name IN ('Kelvorra', 'Nivaquel', 'Brumexta'), false) AS is_cold_chain
FROM typed_drugs
WHERE row_no IN (
    SELECT row_no FROM first_records WHERE table_name = 'raw_drugs' AND rejection IS NULL
)
