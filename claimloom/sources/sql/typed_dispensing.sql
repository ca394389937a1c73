-- The dispensing file with its stored types, uncleaned.
-- uses: raw_records
SELECT row_no, record_id AS dispense_id,
    cell['claim_id'].txt AS claim_id,
    cell['dispense_date'].dt AS dispense_date,
    cell['ship_date'].dt AS ship_date,
    cell['delivery_date'].dt AS delivery_date,
    cell['delivery_method'].txt AS delivery_method,
    cell['refill_number'].num::SMALLINT AS refill_number,
    cell['days_to_ship'].num::SMALLINT AS days_to_ship,
    cell['days_to_deliver'].num::SMALLINT AS days_to_deliver,
    cell['pharmacist_notes'].txt AS pharmacist_notes
FROM raw_records WHERE table_name = 'raw_dispensing'
