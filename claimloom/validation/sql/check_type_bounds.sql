-- uses: raw_cells
SELECT table_name, row_no, record_id, column_name, problem FROM raw_cells WHERE problem <> 'missing'
