-- uses: shown_claims
SELECT therapy_area, count(*) AS claim_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM shown_claims GROUP BY 1
