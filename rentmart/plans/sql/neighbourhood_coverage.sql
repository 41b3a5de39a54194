WITH mentions AS (
    SELECT market, lower(trim(neighbourhood, ' ')) AS area, id, true AS is_listing FROM listings
    UNION ALL
    SELECT market, lower(trim(neighbourhood, ' ')), NULL, false FROM neighbourhoods
)
SELECT market, area AS neighbourhood, count(*) FILTER (is_listing) AS listing_rows,
       count(DISTINCT id) AS listings,
       CASE WHEN bool_and(is_listing) THEN 'unknown'
            WHEN bool_or(is_listing) THEN 'matched'
            ELSE 'unused' END AS status
FROM mentions
WHERE area <> ''
GROUP BY market, area
