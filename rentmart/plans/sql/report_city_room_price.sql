-- uses: mart_apartment
SELECT avg(price) AS avg_price, city, room_type FROM mart_apartment GROUP BY ALL
