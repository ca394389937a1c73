-- uses: clean_dispensing, clean_claims, sound_rows
WITH sent AS (
    SELECT * EXCLUDE (row_no) FROM clean_dispensing
    WHERE row_no IN (SELECT row_no FROM sound_rows WHERE table_name = 'raw_dispensing')
        AND claim_id IN (SELECT claim_id FROM claims UNION SELECT claim_id FROM clean_claims)
)
SELECT * FROM dispensing_events ANTI JOIN sent USING (dispense_id)
UNION ALL
SELECT sent.*, if(stored.dispense_id IS NULL, TIMESTAMP '2025-07-01', stored.created_at)
FROM sent LEFT JOIN dispensing_events AS stored ON sent.dispense_id = stored.dispense_id
