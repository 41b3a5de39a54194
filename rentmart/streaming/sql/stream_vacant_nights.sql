-- uses: current_listings, latest_nights
SELECT market, neighbourhood, count(*) AS nights, count(*) FILTER (NOT blocked) AS vacant_nights
FROM latest_nights
JOIN current_listings USING (listing_id)
GROUP BY market, neighbourhood
