WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(service_date)), max(service_date), INTERVAL 1 MONTH
    ))::DATE AS month FROM claims
), totals AS (
    SELECT month, insurance_type, count(DISTINCT p.patient_id) AS members,
        count(DISTINCT c.patient_id) AS patients_served, count(claim_id) AS claim_count,
        coalesce(sum(paid_amount_usd), 0) AS total_paid
    FROM months JOIN patients AS p ON date_trunc('month', enrollment_date) <= month
    LEFT JOIN claims AS c
        ON c.patient_id = p.patient_id AND date_trunc('month', service_date) = month
    GROUP BY ALL
)
SELECT *, round((total_paid * 1000)::BIGINT // members * 0.001, 2) AS paid_per_member FROM totals
