-- uses: current_listings
SELECT market, neighbourhood, count(*) AS listings, count(DISTINCT host_id) AS hosts,
       avg((anywhere > 1)::INT) AS multi_host_share, max(here) / count(*) AS top_host_share,
       avg(price) AS avg_price, median(minimum_nights)::DOUBLE AS median_minimum_nights
FROM (
    SELECT *, count(*) OVER (PARTITION BY host_id) AS anywhere,
           count(*) OVER (PARTITION BY host_id, market, neighbourhood) AS here
    FROM current_listings
    WHERE host_id IS NOT NULL
)
GROUP BY market, neighbourhood
