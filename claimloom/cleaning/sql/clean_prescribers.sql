-- uses: first_records
SELECT row_no, record_id AS prescriber_id,
    repeat('0', greatest(10 - length(cell['npi'].stripped), 0)) || cell['npi'].stripped AS npi,
    cell['specialty'].stripped AS specialty,
    upper(cell['state'].stripped) AS state,
    true AS is_active
FROM first_records WHERE table_name = 'raw_prescribers'
