-- uses: mart_home_value, apartment_job
WITH homes AS (
    SELECT city, avg(home_value) AS home_value
    FROM mart_home_value
    WHERE year(date) >= 2016
    GROUP BY city
)
SELECT home_value, city, avg(price) AS avg_apt_price_day, room_type AS type_room,
       home_value / nullif(avg(price), 0) AS homeval_to_apt_ratio
FROM apartment_job
JOIN homes USING (city)
GROUP BY city, home_value, room_type
