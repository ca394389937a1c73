-- uses: shown_claims
SELECT brand_name, 100 * count(*) FILTER (claim_status = 'Denied') / count(*) AS denial_rate,
    count(*) AS total_claims
FROM shown_claims WHERE brand_name IS NOT NULL
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
