SELECT date, rental, coalesce(city, market) AS city
FROM rent_series
UNPIVOT INCLUDE NULLS (
    rental FOR market IN (austin AS 'Austin', boston AS 'Boston', la AS 'LA')
)
GROUP BY market, date, rental, coalesce(city, market)
