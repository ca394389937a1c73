-- The days that each approved claim covers, found one claim after the other. `stops` is exclusive.
WITH RECURSIVE numbered AS (
    SELECT patient_id, drug_id, service_date,
        if(days_supply IN (60, 90), days_supply, 30)::INTEGER AS supply,
        row_number() OVER (PARTITION BY patient_id, drug_id ORDER BY service_date, claim_id) AS n
    FROM claims WHERE claim_status = 'Approved'
), spans AS (
    SELECT patient_id, drug_id, n, service_date,
        service_date AS starts, service_date + supply AS stops, 0::BIGINT AS gap
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT f.patient_id, f.drug_id, f.n, f.service_date,
        greatest(f.service_date, stops), greatest(f.service_date, stops) + supply,
        greatest(f.service_date - stops, 0)
    FROM spans JOIN numbered AS f
        ON f.patient_id = spans.patient_id AND f.drug_id = spans.drug_id AND f.n = spans.n + 1
)
SELECT *, (SELECT max(service_date) + 1 FROM claims) AS period_stops FROM spans
