-- The drug file with its stored types, uncleaned.
-- uses: raw_records
SELECT row_no, record_id AS drug_id,
    cell['brand_name'].txt AS brand_name,
    cell['generic_name'].txt AS generic_name,
    cell['therapy_area'].txt AS therapy_area,
    cell['manufacturer'].txt AS manufacturer,
    cell['avg_monthly_cost_usd'].num AS avg_monthly_cost_usd
FROM raw_records WHERE table_name = 'raw_drugs'
