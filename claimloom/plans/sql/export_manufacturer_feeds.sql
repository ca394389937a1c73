WITH profiled AS (
    SELECT *, if(age >= 0, least(age // 10 * 10, 90), NULL)::INTEGER AS age_band
    FROM claims JOIN drugs USING (drug_id) LEFT JOIN patients USING (patient_id)
), judged AS (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY manufacturer, state, age_band) >= 5
        AS is_common
    FROM profiled
)
SELECT sha256(concat_ws('|', 'trial-run', manufacturer, claim_id)) AS claim_token,
    sha256(concat_ws('|', 'trial-run', manufacturer, patient_id)) AS patient_token,
    manufacturer, brand_name, date_trunc('month', service_date)::DATE AS service_month,
    claim_status, days_supply, quantity_dispensed,
    if(is_common, state, NULL) AS state, if(is_common, age_band, NULL) AS age_band
FROM judged
