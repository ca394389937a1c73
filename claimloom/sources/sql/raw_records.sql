-- Every delivered record, with its cells in a map by column name.
-- uses: raw_cells
SELECT table_name, row_no, record_id,
    row_no = min(row_no) OVER (PARTITION BY table_name, record_id) AS is_first,
    map_from_entries(list((column_name, struct_pack(txt, stripped, num, dt, problem)))) AS cell
FROM raw_cells
GROUP BY table_name, row_no, record_id
