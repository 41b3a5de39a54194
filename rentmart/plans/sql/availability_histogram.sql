-- uses: current_listings
SELECT market, (floor(availability_365 / 30) * 30)::BIGINT AS band_start, count(*) AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM current_listings
GROUP BY market, band_start
