-- uses: raw_cells
SELECT row_no, column_name, txt AS delivered,
    if(column_name = 'state', upper(stripped), stripped) AS cleaned
FROM raw_cells
WHERE table_name = 'raw_patients' AND kind = 'text' AND cleaned <> delivered
