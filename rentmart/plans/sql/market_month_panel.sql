-- uses: mart_longrent, mart_home_value, mart_inventory
SELECT *,
       (SELECT avg(s.rental) FROM mart_longrent s
        WHERE city = market AND date_trunc('month', date) = month_start) AS rent,
       (SELECT avg(s.home_value) FROM mart_home_value s
        WHERE city = market AND date_trunc('month', date) = month_start) AS home_value,
       (SELECT avg(s.inventory) FROM mart_inventory s
        WHERE city = market AND date_trunc('month', date) = month_start) AS inventory
FROM (
    SELECT market, date_trunc('month', date)::DATE AS month_start, count(*) AS calendar_rows,
           avg(price) AS nightly_price
    FROM listing_calendar
    WHERE date IS NOT NULL AND minimum_nights <= 10
    GROUP BY ALL
)
