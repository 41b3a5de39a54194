-- uses: current_listings, mart_longrent
WITH rents AS (
    SELECT city, date, avg(rental) AS rent
    FROM mart_longrent
    WHERE date IS NOT NULL AND rental > 0
    GROUP BY ALL
)
SELECT l.listing_id, l.city, l.price, r.date AS rent_date, r.rent,
       CASE WHEN l.price > 0 THEN r.rent / l.price END AS nights
FROM current_listings l
ASOF LEFT JOIN rents r ON r.city = l.city AND r.date <= make_timestamp(epoch_us(l.scraped_at))::DATE
