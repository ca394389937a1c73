-- uses: raw_cells
SELECT row_no, column_name, txt AS delivered, '30' AS cleaned
FROM raw_cells WHERE column_name = 'days_supply' AND coalesce(num, 0) NOT IN (30, 60, 90)
