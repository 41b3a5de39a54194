SELECT date, home_value, coalesce(city, market) AS city
FROM home_value_series
UNPIVOT INCLUDE NULLS (
    home_value FOR market IN (austin AS 'Austin', boston AS 'Boston', la AS 'LA')
)
GROUP BY market, date, home_value, coalesce(city, market)
