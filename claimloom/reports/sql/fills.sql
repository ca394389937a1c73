-- The dispensing events of approved claims for a known drug.
SELECT patient_id, therapy_area, service_date, paid_amount_usd, refill_number
FROM dispensing_events JOIN claims USING (claim_id) JOIN drugs USING (drug_id)
WHERE claim_status = 'Approved'
