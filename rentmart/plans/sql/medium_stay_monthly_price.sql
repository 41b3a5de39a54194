SELECT avg(price) AS avg_price, month(date) AS month
FROM listing_calendar
WHERE market = 'Austin' AND minimum_nights >= 14
GROUP BY ALL
ORDER BY avg_price DESC NULLS LAST, month NULLS FIRST
LIMIT 12
