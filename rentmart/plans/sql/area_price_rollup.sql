-- uses: current_listings
SELECT (3 - grouping(market) - grouping(neighbourhood_group) - grouping(neighbourhood))::BIGINT
           AS depth,
       market, neighbourhood_group, neighbourhood, count(*) AS listings,
       count(DISTINCT host_id) AS hosts, avg(price) AS avg_price
FROM current_listings
GROUP BY ROLLUP (market, neighbourhood_group, neighbourhood)
HAVING count(*) > 0
