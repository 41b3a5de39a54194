SELECT min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price, neighbourhood
FROM listings
WHERE market = 'Austin'
GROUP BY ALL
HAVING min(price) >= 10
ORDER BY max_price DESC, neighbourhood NULLS FIRST
LIMIT 10
