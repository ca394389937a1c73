-- uses: first_records
SELECT rejection AS check_name, count(*) AS issue_count
FROM first_records WHERE rejection IS NOT NULL
GROUP BY ALL
