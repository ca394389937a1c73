-- uses: shown_claims
SELECT quarter,
    coalesce(sum(billed_amount_usd), 0)::DECIMAL(20, 2) AS billed,
    coalesce(sum(paid_amount_usd), 0)::DECIMAL(20, 2) AS paid
FROM shown_claims WHERE quarter IS NOT NULL GROUP BY ALL
