-- uses: shown_claims
SELECT month, claim_status, count(*) AS claim_count
FROM shown_claims WHERE month IS NOT NULL GROUP BY ALL
