SELECT date, inventory, coalesce(city, market) AS city
FROM inventory_series
UNPIVOT INCLUDE NULLS (
    inventory FOR market IN (austin AS 'Austin', boston AS 'Boston', la AS 'LA')
)
GROUP BY market, date, inventory, coalesce(city, market)
