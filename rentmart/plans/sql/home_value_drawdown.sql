-- uses: mart_home_value
WITH days AS (
    SELECT city, date, avg(home_value) AS mean
    FROM mart_home_value
    WHERE date IS NOT NULL AND home_value > 0
    GROUP BY ALL
)
SELECT t.city, 100 * (p.mean - t.mean) / p.mean AS max_fall_percent, p.date AS peak_date,
       t.date AS trough_date
FROM days t
JOIN days p ON p.city = t.city AND p.date <= t.date
QUALIFY row_number() OVER (PARTITION BY t.city ORDER BY max_fall_percent DESC, t.date, p.date) = 1
