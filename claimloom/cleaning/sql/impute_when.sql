-- uses: raw_records
SELECT row_no, 'denial_reason' AS column_name, cell['denial_reason'].txt AS delivered,
    'Unspecified' AS cleaned
FROM raw_records WHERE cell['claim_status'].stripped = 'Denied' AND delivered IS NULL
