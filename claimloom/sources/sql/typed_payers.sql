-- The payer file, uncleaned.
-- uses: raw_records
SELECT row_no, record_id AS payer_id,
    cell['payer_name'].txt AS payer_name,
    cell['payer_type'].txt AS payer_type
FROM raw_records WHERE table_name = 'raw_payers'
