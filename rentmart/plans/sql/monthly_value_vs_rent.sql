SELECT avg(h.austin) AS avg_home, avg(r.austin) AS avg_rent, month(r.date) AS month
FROM rent_series r
JOIN home_value_series h ON month(h.date) = month(r.date)
WHERE year(r.date) = 2020
GROUP BY ALL
ORDER BY avg_rent DESC NULLS LAST, month
LIMIT 10
