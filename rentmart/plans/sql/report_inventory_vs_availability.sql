-- uses: mart_inventory, apartment_job
WITH years AS (
    SELECT city, year(date) AS y, avg(inventory) AS homes FROM mart_inventory GROUP BY ALL
)
SELECT avg(a.availability) AS avg_availability,
       avg(100 * (later.homes - earlier.homes) / nullif(earlier.homes, 0)) AS avg_change_inventory,
       a.city
FROM apartment_job a
JOIN years earlier ON earlier.city = a.city
JOIN years later ON later.city = a.city AND later.y = earlier.y + 1
GROUP BY a.city
