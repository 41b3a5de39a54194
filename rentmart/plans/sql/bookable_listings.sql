SELECT id AS listing_id, market, host_id, room_type, price
FROM listings
WHERE id IN (
    SELECT c.listing_id FROM listing_calendar c WHERE available AND month(date) BETWEEN 6 AND 8
)
