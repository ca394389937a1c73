-- uses: clean_claims
SELECT * FROM claims ANTI JOIN clean_claims USING (claim_id)
UNION ALL
SELECT sent.* EXCLUDE (row_no),
    if(stored.claim_id IS NULL, TIMESTAMP '2025-07-01', stored.created_at), TIMESTAMP '2025-07-01'
FROM clean_claims AS sent LEFT JOIN claims AS stored ON sent.claim_id = stored.claim_id
WHERE sent.claim_id IS NOT NULL
