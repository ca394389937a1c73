-- uses: shown_claims
SELECT row_number() OVER (ORDER BY row_no, matched_rows)::INTEGER AS position,
    claim_id, patient_id, brand_name, claim_status, billed_amount_usd, paid_amount_usd,
    service_date, payer_name
FROM shown_claims ORDER BY 1 LIMIT 50
