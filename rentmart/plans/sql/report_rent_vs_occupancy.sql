-- uses: report_rent_increase, apartment_job
SELECT avg(percent_rent_increase) AS avg_percent_rent_inc, city,
       100 * avg((availability <= 0)::INT) AS occupy_rate
FROM apartment_job
JOIN report_rent_increase ON city1 = city AND year1 > 2017
GROUP BY city
HAVING max(availability) > 0
