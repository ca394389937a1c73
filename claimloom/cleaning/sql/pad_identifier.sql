-- uses: raw_cells
SELECT row_no, column_name, txt AS delivered,
    repeat('0', greatest(10 - length(stripped), 0)) || stripped AS cleaned
FROM raw_cells WHERE column_name = 'npi' AND cleaned <> delivered
