WITH RECURSIVE visits AS (
    SELECT DISTINCT patient_id, prescriber_id FROM claims
), links AS (
    SELECT a.prescriber_id, b.prescriber_id AS partner
    FROM visits AS a JOIN visits AS b USING (patient_id)
    WHERE a.prescriber_id <> b.prescriber_id
    GROUP BY ALL HAVING count(*) >= 3
), reachable AS (
    SELECT prescriber_id, prescriber_id AS member FROM visits
    UNION
    SELECT reachable.prescriber_id, partner
    FROM reachable JOIN links ON links.prescriber_id = reachable.member
)
SELECT prescriber_id, min(member) AS network_id, count(*) AS network_size,
    (SELECT count(*) FROM links WHERE links.prescriber_id = reachable.prescriber_id) AS link_count
FROM reachable GROUP BY prescriber_id
