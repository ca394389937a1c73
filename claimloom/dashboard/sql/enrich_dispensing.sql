-- uses: typed_dispensing, wide_claims
SELECT events.*, therapy_area, brand_name
FROM typed_dispensing AS events
LEFT JOIN (SELECT DISTINCT claim_id, therapy_area, brand_name FROM wide_claims) AS products
    ON events.claim_id = products.claim_id
