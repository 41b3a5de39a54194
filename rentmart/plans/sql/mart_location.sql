SELECT id AS listing_id, neighbourhood_group, neighbourhood, latitude, longitude
FROM (
    SELECT DISTINCT market, id, neighbourhood_group, neighbourhood, latitude, longitude
    FROM listings
    WHERE id IS NOT NULL
)
