-- uses: located_listings
WITH RECURSIVE cells AS (
    SELECT floor(128 * latitude)::BIGINT AS cell_y, floor(128 * longitude)::BIGINT AS cell_x,
           count(*) AS n, min(listing_id) AS id
    FROM located_listings
    GROUP BY ALL
),
touching AS (
    SELECT a.id, b.id AS other
    FROM cells a
    JOIN cells b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
    WHERE a.n >= 3 AND b.n >= 3
),
reachable(id, other) AS (
    SELECT id, other FROM touching
    UNION
    SELECT r.id, t.other FROM reachable r JOIN touching t ON t.id = r.other
)
SELECT c.cell_y, c.cell_x, c.n AS listings, min(m.id) AS hotspot_id,
       sum(m.n)::BIGINT AS hotspot_listings
FROM cells c
LEFT JOIN reachable r ON r.id = c.id
LEFT JOIN cells m ON m.id = r.other
GROUP BY c.cell_y, c.cell_x, c.n
