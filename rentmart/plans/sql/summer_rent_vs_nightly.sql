WITH rents AS (SELECT month(date) AS month, avg(austin) AS mean FROM rent_series GROUP BY ALL)
SELECT any_value(rents.mean) AS lt_rent, avg(price) AS nightly_price, rents.month
FROM listing_calendar
JOIN rents ON rents.month = month(date)
WHERE market = 'Austin' AND rents.month BETWEEN 6 AND 8
GROUP BY ALL
