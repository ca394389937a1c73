-- uses: shown_claims
SELECT denial_reason AS reason, count(*) AS claim_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM shown_claims WHERE claim_status = 'Denied' AND denial_reason IS NOT NULL GROUP BY 1
