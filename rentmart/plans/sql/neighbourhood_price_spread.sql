-- uses: current_listings
SELECT l.market, l.neighbourhood, count(*) AS priced_rows, avg(c.price) AS avg_price,
       stddev_samp(c.price) AS stddev_price, quantile_cont(c.price, 0.25) AS p25,
       quantile_cont(c.price, 0.5) AS p50, quantile_cont(c.price, 0.75) AS p75
FROM listing_calendar c
JOIN current_listings l USING (listing_id)
WHERE c.price > 0
GROUP BY l.market, l.neighbourhood
