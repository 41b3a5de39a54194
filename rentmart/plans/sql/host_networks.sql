WITH RECURSIVE holdings AS (SELECT DISTINCT id, host_id FROM listings WHERE host_id IS NOT NULL),
reachable(host_id, other) AS (
    SELECT host_id, host_id FROM holdings
    UNION
    SELECT r.host_id, b.host_id
    FROM reachable r
    JOIN holdings a ON a.host_id = r.other
    JOIN holdings b ON b.id = a.id
)
SELECT r.host_id, min(other) AS network_id, count(DISTINCT other) AS network_hosts,
       count(DISTINCT id) AS network_listings
FROM reachable r
JOIN holdings h ON h.host_id = r.other
GROUP BY r.host_id
