-- uses: mart_apartment
SELECT avg(price) AS avg_price, city, room_type
FROM mart_apartment
WHERE minimum_nights > 90
GROUP BY ALL
