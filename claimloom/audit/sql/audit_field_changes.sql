-- uses: claim_entries
WITH images AS (
    SELECT log_id, 'old' AS side, unnest(old_image) FROM claim_entries
    UNION ALL SELECT log_id, 'new', unnest(new_image) FROM claim_entries
), fields AS (
    SELECT log_id, column_name,
        max(shown) FILTER (side = 'old') AS old_value, max(shown) FILTER (side = 'new') AS new_value
    FROM (
        SELECT log_id, side,
            COLUMNS(* EXCLUDE (log_id, side, claim_id, created_at, updated_at))::VARCHAR
        FROM images
    ) UNPIVOT INCLUDE NULLS (shown FOR column_name IN (* EXCLUDE (log_id, side)))
    GROUP BY ALL
)
SELECT log_id, column_name, claim_id, changed_by, changed_at, old_value, new_value
FROM fields JOIN claim_entries USING (log_id)
WHERE action = 'UPDATE' AND old_value IS DISTINCT FROM new_value
