-- uses: raw_cells
WITH numbers AS (
    SELECT record_id AS prescriber_id,
        repeat('0', greatest(10 - length(stripped), 0)) || stripped AS npi
    FROM raw_cells WHERE column_name = 'npi' AND record_id IS NOT NULL
), pooled AS (
    SELECT * FROM numbers
    UNION ALL SELECT prescriber_id, npi FROM prescribers ANTI JOIN numbers USING (prescriber_id)
)
SELECT table_name, column_name, txt AS key_value, count(*) AS occurrences
FROM raw_cells WHERE kind = 'id' AND txt IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_prescribers', 'npi', npi, count(DISTINCT prescriber_id)
FROM pooled WHERE npi IS NOT NULL
GROUP BY npi HAVING count(DISTINCT prescriber_id) > 1
