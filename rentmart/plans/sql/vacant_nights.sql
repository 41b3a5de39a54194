SELECT count(*) AS total_unoccupied, neighbourhood
FROM listings l
JOIN listing_calendar c ON c.market = l.market AND c.listing_id = l.id
WHERE l.market = 'Austin' AND available
GROUP BY ALL
ORDER BY total_unoccupied DESC, neighbourhood NULLS FIRST
LIMIT 5
