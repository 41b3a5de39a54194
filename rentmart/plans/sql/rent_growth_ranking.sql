-- uses: mart_longrent
WITH years AS (
    SELECT city, year(date) AS y, avg(rental) AS rent
    FROM mart_longrent
    WHERE year(date) < 2021 AND rental > 0
    GROUP BY ALL
),
growth AS (
    SELECT city, min(y) AS first_year, max(y) AS last_year, arg_min(rent, y) AS first_rent,
           arg_max(rent, y) AS last_rent,
           100 * (pow(last_rent / first_rent, 1 / (last_year - first_year)) - 1) AS growth_percent
    FROM years
    GROUP BY city
    HAVING count(*) > 1
)
SELECT *, rank() OVER (ORDER BY round(growth_percent, 6) DESC) AS growth_rank FROM growth
