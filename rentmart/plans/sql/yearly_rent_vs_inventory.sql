WITH for_sale AS (
    SELECT avg(austin) AS inv_aus, avg(boston) AS inv_bos, avg(la) AS inv_la, year(date) AS year
    FROM inventory_series
    GROUP BY ALL
)
SELECT avg(usa) AS us, avg(austin) AS atx, avg(boston) AS bos, avg(la) AS la, for_sale.*
FROM rent_series
JOIN for_sale ON for_sale.year = year(date)
WHERE for_sale.year < 2021
GROUP BY ALL
ORDER BY for_sale.year
LIMIT 5
