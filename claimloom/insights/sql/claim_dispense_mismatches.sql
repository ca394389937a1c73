SELECT claim_id,
    CASE
        WHEN claim_status IS NULL THEN 'unknown_claim'
        WHEN claim_status = 'Approved' THEN 'approved_not_dispensed'
        ELSE 'dispensed_not_approved'
    END AS finding,
    claim_status, billed_amount_usd,
    count(dispense_id) AS event_count, min(dispense_date) AS first_dispense_date
FROM claims FULL JOIN dispensing_events USING (claim_id)
WHERE (claim_status IS NOT DISTINCT FROM 'Approved') = (dispense_id IS NULL)
GROUP BY ALL
