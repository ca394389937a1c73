-- uses: typed_drugs
SELECT row_no, drug_id, brand_name, 4::SMALLINT AS formulary_tier, true AS requires_prior_auth,
    coalesce(brand_name IN ('Kelvorra', 'Nivaquel', 'Brumexta'), false) AS is_cold_chain
FROM typed_drugs
