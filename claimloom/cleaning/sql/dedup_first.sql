-- uses: raw_cells
PIVOT (
    SELECT row_no, column_name, txt FROM raw_cells WHERE table_name = 'raw_dispensing'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY record_id)
)
ON column_name IN (
    'dispense_id', 'claim_id', 'dispense_date', 'ship_date', 'delivery_date', 'delivery_method',
    'pharmacist_notes', 'refill_number', 'days_to_ship', 'days_to_deliver'
) USING max(txt)
