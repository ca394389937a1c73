-- uses: shown_claims
SELECT payer_name, payer_type, coalesce(sum(paid_amount_usd), 0)::DECIMAL(20, 2) AS paid_amount_usd
FROM shown_claims WHERE payer_name IS NOT NULL AND claim_status = 'Approved' GROUP BY ALL
