-- The prescriber file, uncleaned.
-- uses: raw_records
SELECT row_no, record_id AS prescriber_id,
    cell['specialty'].txt AS specialty,
    cell['state'].txt AS state,
    cell['npi'].txt AS npi
FROM raw_records WHERE table_name = 'raw_prescribers'
