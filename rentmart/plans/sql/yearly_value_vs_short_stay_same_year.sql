WITH homes AS (SELECT year(date) AS year, avg(austin) AS mean FROM home_value_series GROUP BY ALL)
SELECT any_value(homes.mean) AS avg_home_value, avg(price) AS price, homes.year
FROM listing_calendar
JOIN homes ON homes.year = year(date)
WHERE market = 'Austin' AND minimum_nights <= 10
GROUP BY homes.year
ORDER BY avg(price) NULLS FIRST, homes.year
LIMIT 10
