SELECT * EXCLUDE (market)
FROM (
    SELECT DISTINCT l.market, l.id AS listing_id, coalesce(l.city, l.market) AS city, l.host_id,
           l.name, l.room_type, l.price, l.minimum_nights, c.maximum_nights, l.availability_365,
           l.number_of_reviews, l.last_review, l.reviews_per_month
    FROM listings l
    JOIN listing_calendar c ON c.market = l.market AND c.listing_id = l.id
)
