-- uses: mart_longrent, mart_home_value, mart_inventory
WITH months AS (
    SELECT series, city, date_trunc('month', date)::DATE AS month_start,
           count(*) AS readings, avg(reading) AS mean
    FROM (
        SELECT 'rent' AS series, city, date, rental AS reading FROM mart_longrent WHERE rental > 0
        UNION ALL
        SELECT 'home_value', city, date, home_value FROM mart_home_value WHERE home_value > 0
        UNION ALL
        SELECT 'inventory', city, date, inventory FROM mart_inventory WHERE inventory >= 0
    )
    WHERE date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT series, city,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS m
    FROM months
    GROUP BY series, city
)
SELECT g.series, g.city, m AS month_start, if(a.month_start = m, a.readings, 0) AS readings,
       a.mean + (b.mean - a.mean) * date_diff('month', a.month_start, m)
                / greatest(date_diff('month', a.month_start, b.month_start), 1) AS value
FROM grid g
ASOF JOIN months a ON a.series = g.series AND a.city = g.city AND a.month_start <= m
ASOF JOIN months b ON b.series = g.series AND b.city = g.city AND b.month_start >= m
