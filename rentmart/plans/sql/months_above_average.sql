-- uses: mart_inventory
WITH readings AS (SELECT * FROM mart_inventory WHERE city = 'Boston' AND year(date) = 2019)
SELECT avg(inventory) AS inventory_in_month, month(date) AS month
FROM readings
GROUP BY ALL
HAVING avg(inventory) > (SELECT avg(inventory) FROM readings)
