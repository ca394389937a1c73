-- uses: enrich_dispensing
SELECT delivery_method AS method, count(*) AS event_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM enrich_dispensing WHERE delivery_method IS NOT NULL GROUP BY 1
