-- uses: first_records
SELECT row_no, record_id AS payer_id,
    cell['payer_name'].stripped AS payer_name,
    CASE WHEN cell['payer_type'].stripped IN ('Government', 'Managed Medicaid')
        THEN cell['payer_type'].stripped ELSE 'Commercial'
    END AS payer_type
FROM first_records WHERE table_name = 'raw_payers' AND rejection IS NULL
