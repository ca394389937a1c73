-- uses: wide_claims
SELECT * FROM (
    SELECT 'year' AS facet, year::VARCHAR AS value FROM wide_claims
    UNION SELECT 'therapy_area', therapy_area FROM wide_claims
    UNION SELECT 'payer_type', payer_type FROM wide_claims
    UNION SELECT 'claim_status', unnest(['Approved', 'Denied', 'Pending'])
) WHERE value IS NOT NULL
