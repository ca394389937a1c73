-- The wide rows that pass when every filter is left at "all".
-- uses: wide_claims
SELECT * FROM wide_claims
WHERE therapy_area IS NOT NULL AND payer_type IS NOT NULL
    AND claim_status IN ('Approved', 'Denied', 'Pending')
