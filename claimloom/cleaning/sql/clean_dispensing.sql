-- uses: first_records, typed_dispensing
SELECT typed.* REPLACE (
    if(cell['refill_number'].problem <> 'oversized', 0, refill_number)::SMALLINT AS refill_number,
    if(cell['days_to_ship'].problem <> 'oversized', 0, days_to_ship)::SMALLINT AS days_to_ship,
    if(cell['days_to_deliver'].problem <> 'oversized', 0, days_to_deliver)::SMALLINT
        AS days_to_deliver
)
FROM typed_dispensing AS typed JOIN first_records AS record ON typed.row_no = record.row_no
WHERE table_name = 'raw_dispensing'
