-- uses: mart_inventory
WITH months AS (
    SELECT city, date_trunc('month', date)::DATE AS month_start, avg(inventory) AS mean
    FROM mart_inventory
    WHERE inventory IS NOT NULL
    GROUP BY ALL
)
SELECT m.city, m.month_start, m.mean AS inventory, p.mean AS previous_inventory,
       100 * (m.mean - p.mean) / nullif(p.mean, 0) AS percent_change,
       coalesce(abs(round(percent_change, 6)) > 10, false) AS is_swing
FROM months m
JOIN months p ON p.city = m.city AND p.month_start + INTERVAL 1 MONTH = m.month_start
