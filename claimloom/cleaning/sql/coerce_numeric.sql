-- uses: raw_cells
SELECT row_no, column_name, txt AS delivered,
    if(problem IN ('missing', 'unreadable'), '0.00', num::VARCHAR) AS cleaned
FROM raw_cells
WHERE table_name = 'raw_claims' AND kind = 'money' AND cleaned IS DISTINCT FROM delivered
