-- uses: mart_longrent, mart_home_value, mart_inventory
WITH months AS (
    SELECT DISTINCT series, city, date_trunc('month', date) AS month_start
    FROM (
        SELECT 'rental' AS series, city, date FROM mart_longrent WHERE rental IS NOT NULL
        UNION ALL SELECT 'home_value', city, date FROM mart_home_value WHERE home_value IS NOT NULL
        UNION ALL SELECT 'inventory', city, date FROM mart_inventory WHERE inventory IS NOT NULL
    )
)
SELECT m.series, m.city, (m.month_start + INTERVAL 1 MONTH)::DATE AS first_missing,
       (min(later.month_start) - INTERVAL 1 MONTH)::DATE AS last_missing,
       date_diff('month', m.month_start, min(later.month_start)) - 1 AS months
FROM months m
JOIN months later
  ON later.series = m.series AND later.city = m.city AND later.month_start > m.month_start
GROUP BY m.series, m.city, m.month_start
HAVING first_missing <= last_missing
