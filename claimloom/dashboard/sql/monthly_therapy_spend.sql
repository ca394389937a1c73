-- uses: shown_claims
SELECT month, therapy_area, coalesce(sum(paid_amount_usd), 0)::DECIMAL(20, 2) AS paid_amount_usd
FROM shown_claims WHERE month IS NOT NULL AND claim_status = 'Approved' GROUP BY ALL
