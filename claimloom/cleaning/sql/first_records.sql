-- The first record of each id in each file, with the cleaning rule that rejects it, if any.
-- uses: raw_records
SELECT *, CASE table_name
    WHEN 'raw_payers' THEN CASE WHEN record_id IS NULL THEN 'payers: missing payer_id' END
    WHEN 'raw_drugs' THEN CASE
        WHEN record_id IS NULL THEN 'drugs: missing drug_id'
        WHEN cell['avg_monthly_cost_usd'].problem IN ('missing', 'unreadable')
            OR cell['avg_monthly_cost_usd'].num <= 0
            OR cell['avg_monthly_cost_usd'].stripped LIKE '-%' THEN 'drugs: invalid cost'
    END
    WHEN 'raw_patients' THEN CASE
        WHEN coalesce(cell['gender'].stripped, '') NOT IN ('M', 'F', 'Other')
            THEN 'patients: invalid gender'
        WHEN coalesce(cell['insurance_type'].stripped, '')
            NOT IN ('Commercial', 'Medicare', 'Medicaid') THEN 'patients: invalid insurance type'
    END
    WHEN 'raw_claims' THEN CASE
        WHEN coalesce(cell['claim_status'].stripped, '')
            NOT IN ('Approved', 'Denied', 'Pending', 'Reversed') THEN 'claims: invalid status'
    END
END AS rejection
FROM raw_records WHERE is_first
