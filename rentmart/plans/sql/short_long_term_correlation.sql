-- uses: current_listings, mart_longrent
WITH prices AS (
    SELECT l.city, date_trunc('month', c.date) AS month_start, avg(c.price) AS price
    FROM listing_calendar c
    JOIN current_listings l USING (listing_id)
    WHERE c.price > 0
    GROUP BY ALL
),
rents AS (
    SELECT city, date_trunc('month', date) AS month_start, avg(rental) AS rent
    FROM mart_longrent
    WHERE rental > 0
    GROUP BY ALL
)
SELECT city, count(*) AS shared_months,
       CASE WHEN count(*) >= 3 AND max(price) - min(price) >= 1e-6 AND max(rent) - min(rent) >= 1e-6
            THEN corr(price, rent) END AS correlation
FROM prices
JOIN rents USING (city, month_start)
GROUP BY city
