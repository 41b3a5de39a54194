-- uses: located_listings
WITH offers AS (SELECT * FROM located_listings WHERE price > 0 AND room_type IS NOT NULL),
distances AS (
    SELECT a.listing_id, b.listing_id AS other_id, b.price AS other_price,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ^ 2
           )))) AS metres
    FROM offers a
    JOIN offers b ON b.room_type = a.room_type AND b.listing_id <> a.listing_id
     AND abs(b.latitude - a.latitude) < 0.01
),
nearest AS (
    SELECT *
    FROM distances
    WHERE metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY metres, other_id) <= 5
)
SELECT listing_id, price, count(other_id) AS neighbours, avg(other_price) AS neighbour_price,
       price / avg(other_price) AS price_ratio
FROM offers
LEFT JOIN nearest USING (listing_id)
GROUP BY listing_id, price
