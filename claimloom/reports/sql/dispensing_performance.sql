SELECT delivery_method, count(*) AS dispense_count,
    (sum(days_to_ship) * 1000 // nullif(count(days_to_ship), 0) * 0.001)::DECIMAL(20, 2)
        AS avg_days_to_ship,
    (sum(days_to_deliver) * 1000 // nullif(count(days_to_deliver), 0) * 0.001)::DECIMAL(20, 2)
        AS avg_days_to_deliver,
    median(days_to_deliver::DOUBLE)::DECIMAL(10, 1) AS median_days_to_deliver,
    count(*) FILTER (days_to_deliver > 7) AS late_deliveries,
    (late_deliveries * 100000 // count(*) * 0.001)::DECIMAL(20, 2) AS late_delivery_rate_pct
FROM dispensing_events
GROUP BY delivery_method
