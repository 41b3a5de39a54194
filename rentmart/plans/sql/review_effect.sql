-- uses: current_listings
SELECT market,
       CASE WHEN minimum_nights IS NULL THEN 'unknown'
            WHEN minimum_nights < 10 THEN 'short'
            WHEN minimum_nights > 90 THEN 'long'
            ELSE 'medium' END AS stay,
       (CASE WHEN n = 0 THEN 0 WHEN n < 10 THEN 1 WHEN n < 100 THEN 10 ELSE 100 END)::BIGINT
           AS review_band,
       count(*) AS listings, avg(price) AS avg_price, avg(availability_365) AS avg_availability
FROM (
    SELECT *,
           (SELECT count(DISTINCT date) FROM listing_reviews r
            WHERE r.listing_id = l.listing_id) AS n
    FROM current_listings l
)
GROUP BY ALL
