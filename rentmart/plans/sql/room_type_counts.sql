SELECT count(room_type) AS counting, room_type, neighbourhood
FROM listings
WHERE market = 'Austin' AND price >= 20
GROUP BY ALL
ORDER BY neighbourhood NULLS FIRST, room_type NULLS FIRST
LIMIT 5
