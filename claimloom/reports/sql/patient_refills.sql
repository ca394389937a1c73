-- uses: fills
SELECT patient_id, therapy_area, count(*) AS total_fills, max(refill_number) AS max_refill_num,
    min(service_date) AS first_fill_date, max(service_date) AS last_fill_date,
    sum(paid_amount_usd)::DECIMAL(20, 2) AS total_paid
FROM fills GROUP BY ALL
