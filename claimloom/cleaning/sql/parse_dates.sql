-- uses: raw_cells
SELECT row_no, column_name, txt AS delivered, dt::VARCHAR AS cleaned
FROM raw_cells
WHERE table_name = 'raw_dispensing' AND kind = 'date' AND cleaned IS DISTINCT FROM delivered
