WITH homes AS (SELECT year(date) AS year, avg(austin) AS mean FROM home_value_series GROUP BY ALL)
SELECT any_value(homes.mean) AS avg_home_value, avg(austin) AS avg_inventory, homes.year
FROM inventory_series
JOIN homes ON homes.year = year(date)
WHERE homes.year < 2021
GROUP BY ALL
