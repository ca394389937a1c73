-- Every delivered value, one per row, read as text, number and date.
-- uses: file_columns
WITH sent AS (
    SELECT 'raw_payers' AS table_name, *
    FROM raw_payers UNPIVOT INCLUDE NULLS (sent FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL SELECT 'raw_drugs', *
    FROM raw_drugs UNPIVOT INCLUDE NULLS (sent FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL SELECT 'raw_prescribers', *
    FROM raw_prescribers UNPIVOT INCLUDE NULLS (sent FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL SELECT 'raw_patients', *
    FROM raw_patients UNPIVOT INCLUDE NULLS (sent FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL SELECT 'raw_claims', *
    FROM raw_claims UNPIVOT INCLUDE NULLS (sent FOR column_name IN (* EXCLUDE (row_no)))
    UNION ALL SELECT 'raw_dispensing', *
    FROM raw_dispensing UNPIVOT INCLUDE NULLS (sent FOR column_name IN (* EXCLUDE (row_no)))
), texts AS (
    SELECT *,
        CASE WHEN sent NOT IN (
            '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ) THEN sent END AS txt,
        regexp_replace(txt, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
    FROM sent JOIN file_columns USING (table_name, column_name)
), parsed AS (
    SELECT *,
        kind IN ('money', 'smallint')
            AND regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
        CASE WHEN is_number THEN try_cast(stripped AS DECIMAL(38, 20)) END AS exact,
        CASE kind
            WHEN 'money' THEN try_cast(round(exact, 2) AS DECIMAL(10, 2))
            WHEN 'smallint' THEN try_cast(trunc(exact) AS SMALLINT)
        END AS num,
        CASE WHEN kind = 'date' AND regexp_full_match(stripped, '\d{4}-\d{2}-\d{2}')
            AND stripped >= '0001' THEN try_cast(stripped AS DATE)
        END AS dt
    FROM texts
)
SELECT table_name, row_no, column_name, kind, required, max_length, txt, stripped, num, dt,
    max(txt) FILTER (kind = 'id') OVER (PARTITION BY table_name, row_no) AS record_id,
    CASE
        WHEN txt IS NULL THEN 'missing'
        WHEN length(rtrim(txt, ' ')) > max_length THEN 'too_long'
        WHEN is_number AND num IS NULL THEN 'oversized'
        WHEN kind NOT IN ('id', 'text') AND num IS NULL AND dt IS NULL THEN 'unreadable'
    END AS problem
FROM parsed
