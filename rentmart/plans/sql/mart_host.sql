SELECT host_id, host_name, calculated_host_listings_count AS listings_count
FROM (SELECT DISTINCT market, host_id, host_name, calculated_host_listings_count FROM listings)
