-- uses: claim_entries
WITH undone AS (
    SELECT * FROM claim_entries WHERE changed_at > TIMESTAMP '2024-11-15'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY log_id) = 1
), old_rows AS (
    SELECT claim_id AS record_id, unnest(old_image) FROM undone WHERE action IN ('UPDATE', 'DELETE')
)
SELECT * FROM (
    SELECT * FROM claims ANTI JOIN undone USING (claim_id)
    UNION ALL SELECT * EXCLUDE (claim_id) FROM old_rows
)
WHERE coalesce(created_at <= TIMESTAMP '2024-11-15', true)
