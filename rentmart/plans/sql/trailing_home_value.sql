-- uses: mart_home_value
WITH months AS (
    SELECT city, date_trunc('month', date)::DATE AS month_start, avg(home_value) AS mean
    FROM mart_home_value
    WHERE home_value > 0
    GROUP BY ALL
)
SELECT m.city, m.month_start, m.mean AS home_value, count(*) AS months_covered,
       avg(p.mean) AS trailing_value, m.mean / avg(p.mean) AS value_ratio
FROM months m
JOIN months p
  ON p.city = m.city AND date_diff('month', p.month_start, m.month_start) BETWEEN 0 AND 59
GROUP BY m.city, m.month_start, m.mean
