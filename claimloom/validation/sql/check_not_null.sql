-- uses: raw_cells
SELECT table_name, row_no, record_id, column_name FROM raw_cells WHERE required AND txt IS NULL
