SELECT (SELECT avg(austin) FROM home_value_series) AS avg_home_value, avg(price) AS price,
       year(date) AS year
FROM listing_calendar
WHERE market = 'Austin' AND date IS NOT NULL AND minimum_nights <= 10
  AND EXISTS (SELECT 1 FROM home_value_series)
GROUP BY year(date)
ORDER BY avg(price) NULLS FIRST, year
LIMIT 10
