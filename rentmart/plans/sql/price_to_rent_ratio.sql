-- uses: mart_home_value, mart_longrent
SELECT h.city, year(h.date) AS year, avg(h.home_value) AS home_value, avg(r.rental) AS rental,
       avg(h.home_value) / avg(12 * r.rental) AS years_of_rent
FROM mart_home_value h
JOIN mart_longrent r ON r.city = h.city AND year(r.date) = year(h.date)
WHERE h.home_value > 0 AND r.rental > 0
GROUP BY h.city, year(h.date)
