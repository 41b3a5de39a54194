-- uses: latest_listings
SELECT * FROM latest_listings
