-- uses: current_listings
SELECT market, room_type, count(*) AS listings, avg(price) AS avg_price,
       avg(availability_365) AS avg_availability,
       CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT availability_365) > 1
            THEN corr(availability_365, price) END AS correlation,
       CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT availability_365) > 1
            THEN regr_slope(availability_365, price) END AS slope
FROM current_listings
WHERE price > 0 AND availability_365 IS NOT NULL
GROUP BY market, room_type
