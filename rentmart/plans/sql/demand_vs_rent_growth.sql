-- uses: current_listings, report_rent_increase
WITH demand AS (
    SELECT city, year(date) AS y, count(DISTINCT (listing_id, date)) AS days
    FROM listing_reviews JOIN current_listings USING (listing_id)
    GROUP BY ALL
), growth AS (
    SELECT year2 AS year, ln(b.days / a.days) AS demand, percent_rent_increase AS rent
    FROM report_rent_increase
    JOIN demand a ON a.city = city1 AND a.y = year1
    JOIN demand b ON b.city = city1 AND b.y = year2
    WHERE rent1 > 0 AND rent2 > 0
), years AS (
    SELECT year, count(*) AS cities, avg(demand) AS avg_demand_growth,
           avg(rent) AS avg_rent_increase, corr(rent, demand) AS r, regr_slope(rent, demand) AS b,
           count(*) >= 3 AND least(max(demand) - min(demand), max(rent) - min(rent)) >= 1e-6 AS moves
    FROM growth
    GROUP BY year
)
SELECT * EXCLUDE (r, b, moves), if(moves, r, NULL) AS correlation, if(moves, b, NULL) AS slope
FROM years
