-- uses: latest_listings
SELECT id AS listing_id, coalesce(city, market) AS city, * EXCLUDE (id, city) FROM latest_listings
