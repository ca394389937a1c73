-- uses: claim_entries
WITH chained AS (
    SELECT *, lag(new_image) OVER (PARTITION BY claim_id ORDER BY log_id) AS previous_image,
        max(log_id) OVER (PARTITION BY claim_id) AS last_log_id
    FROM claim_entries
), latest AS (
    SELECT * FROM chained WHERE log_id = last_log_id
)
SELECT DISTINCT claim_id, 'broken_chain' AS finding, last_log_id
FROM chained WHERE previous_image IS NOT NULL AND previous_image IS DISTINCT FROM old_image
UNION ALL SELECT claim_id, 'stale_image', last_log_id
FROM latest JOIN claims AS stored USING (claim_id)
WHERE action <> 'DELETE' AND new_image IS DISTINCT FROM stored
UNION ALL SELECT claim_id, 'missing_row', last_log_id
FROM latest ANTI JOIN claims USING (claim_id) WHERE action <> 'DELETE'
UNION ALL SELECT claim_id, 'undeleted_row', last_log_id
FROM latest SEMI JOIN claims USING (claim_id) WHERE action = 'DELETE'
UNION ALL SELECT claim_id, 'unlogged', NULL
FROM claims ANTI JOIN latest USING (claim_id)
WHERE updated_at >= (SELECT min(changed_at) FROM claim_entries)
