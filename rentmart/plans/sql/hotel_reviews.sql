SELECT sum(number_of_reviews)::BIGINT AS total_reviews, neighbourhood
FROM listings
WHERE market = 'Austin' AND room_type = 'Hotel room'
GROUP BY ALL
ORDER BY ALL NULLS FIRST
LIMIT 5
