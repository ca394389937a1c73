-- uses: shown_claims
SELECT payer_name, 100 * count(*) FILTER (claim_status = 'Denied') / count(*) AS denial_rate,
    count(*) AS volume
FROM shown_claims WHERE payer_name IS NOT NULL GROUP BY ALL
