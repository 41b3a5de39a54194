-- uses: current_listings, latest_nights
SELECT market,
       row_number() OVER (PARTITION BY market ORDER BY round(sum(worth), 2) DESC, host_id)
           AS host_rank,
       host_id, count(DISTINCT listing_id) AS listings, count(*) AS blocked_nights,
       sum(worth) AS revenue
FROM latest_nights
JOIN current_listings USING (listing_id)
WHERE blocked AND host_id IS NOT NULL
GROUP BY market, host_id
QUALIFY host_rank <= 10
