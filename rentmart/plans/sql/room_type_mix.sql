-- uses: current_listings
SELECT city, count(*) AS listings,
       count(*) FILTER (kind = 'entire home') / count(*) AS entire_home,
       count(*) FILTER (kind = 'private room') / count(*) AS private_room,
       count(*) FILTER (kind = 'shared room') / count(*) AS shared_room,
       count(*) FILTER (kind = 'hotel room') / count(*) AS hotel_room,
       1 - count(*) FILTER (kind IN ('entire home', 'private room', 'shared room', 'hotel room'))
           / count(*) AS other
FROM (SELECT city, lower(trim(room_type, ' ')) AS kind FROM current_listings)
GROUP BY city
