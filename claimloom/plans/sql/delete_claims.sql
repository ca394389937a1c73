SELECT claim_id, count(dispense_id) AS event_count,
    if(event_count > 0, 'refused', 'deleted') AS outcome,
    event_count > 0 AS still_stored, (event_count = 0)::BIGINT AS log_entries
FROM claims LEFT JOIN dispensing_events USING (claim_id)
WHERE claim_status = 'Reversed'
GROUP BY claim_id
