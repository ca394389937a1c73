-- uses: claim_entries
WITH entries AS (
    SELECT *, if(action = 'DELETE', 'Deleted', new_image.claim_status) AS claim_status,
        row_number() OVER (PARTITION BY claim_id ORDER BY log_id)
            - row_number() OVER (PARTITION BY claim_id, claim_status ORDER BY log_id) AS island
    FROM claim_entries
), periods AS (
    SELECT claim_id, claim_status, island, min(log_id) AS first_id,
        first(changed_at ORDER BY log_id) AS valid_from, count(*) AS entry_count
    FROM entries GROUP BY ALL
)
SELECT claim_id, (row_number() OVER history)::INTEGER AS period_no, claim_status, valid_from,
    lead(valid_from) OVER history AS valid_to, lead(claim_status) OVER history AS next_status,
    entry_count
FROM periods WINDOW history AS (PARTITION BY claim_id ORDER BY first_id)
