-- uses: current_listings, latest_nights
SELECT city, date_trunc('month', date)::DATE AS month_start, count(DISTINCT listing_id) AS listings,
       count(*) AS nights, count(*) FILTER (blocked) AS blocked_nights,
       100 * count(*) FILTER (blocked) / count(*) AS occupancy_percent
FROM latest_nights
JOIN current_listings USING (listing_id)
GROUP BY ALL
