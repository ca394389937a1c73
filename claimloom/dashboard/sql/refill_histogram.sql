-- uses: enrich_dispensing
SELECT refill_number::INTEGER AS bin_start, count(*) AS event_count
FROM enrich_dispensing WHERE refill_number IS NOT NULL GROUP BY ALL
