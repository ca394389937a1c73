-- uses: enrich_dispensing
SELECT delivery_method, avg(days_to_ship) AS avg_ship, avg(days_to_deliver) AS avg_deliver,
    count(dispense_id) AS event_count
FROM enrich_dispensing WHERE delivery_method IS NOT NULL GROUP BY ALL
