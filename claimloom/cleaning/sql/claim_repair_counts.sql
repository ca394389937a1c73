-- uses: raw_cells, clean_claims
WITH causes AS (
    SELECT payer_id, column_name, CASE
        WHEN kind IN ('money', 'smallint') AND problem IN ('missing', 'unreadable') THEN problem
        WHEN column_name = 'days_supply' AND coalesce(num, 0) NOT IN (30, 60, 90) THEN 'not_allowed'
        WHEN column_name = 'denial_reason' AND claim_status = 'Denied' AND txt IS NULL
            THEN 'missing'
    END AS cause
    FROM raw_cells JOIN clean_claims USING (row_no)
    WHERE table_name = 'raw_claims'
)
SELECT *, count(*) AS repair_count FROM causes WHERE cause IS NOT NULL GROUP BY ALL
