-- uses: raw_cells, first_records
WITH compared AS (
    SELECT sent.row_no, sent.record_id AS claim_id, original.row_no AS first_row_no,
        original.rejection IS NOT NULL AS claim_lost,
        count(*) FILTER (sent.txt IS DISTINCT FROM original.cell[sent.column_name].txt) AS differing
    FROM raw_cells AS sent
    JOIN first_records AS original ON sent.table_name = original.table_name
        AND sent.record_id IS NOT DISTINCT FROM original.record_id
    WHERE sent.table_name = 'raw_claims'
    GROUP BY ALL
)
SELECT row_no, claim_id, first_row_no,
    CASE
        WHEN row_no = first_row_no THEN 'invalid_status'
        WHEN differing = 0 THEN 'exact_repeat'
        ELSE 'conflicting_repeat'
    END AS reason,
    differing::INTEGER AS differing_columns, claim_lost
FROM compared WHERE row_no <> first_row_no OR claim_lost
