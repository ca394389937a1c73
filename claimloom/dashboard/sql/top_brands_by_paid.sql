-- uses: shown_claims
SELECT brand_name, therapy_area,
    coalesce(sum(paid_amount_usd), 0)::DECIMAL(20, 2) AS paid_amount_usd
FROM shown_claims WHERE brand_name IS NOT NULL AND claim_status = 'Approved'
GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10
