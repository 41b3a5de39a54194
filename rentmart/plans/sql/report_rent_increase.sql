-- uses: mart_longrent
WITH years AS (SELECT city, year(date) AS y, avg(rental) AS rent FROM mart_longrent GROUP BY ALL)
SELECT 100 * (later.rent - earlier.rent) / nullif(earlier.rent, 0) AS percent_rent_increase,
       earlier.rent AS rent1, later.rent AS rent2, earlier.y AS year1, later.y AS year2,
       earlier.city AS city1
FROM years earlier
JOIN years later ON later.city = earlier.city AND later.y = earlier.y + 1
