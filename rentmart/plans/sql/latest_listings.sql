SELECT *
FROM listings
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY scraped_at DESC, name DESC, host_id DESC, host_name DESC, neighbourhood_group DESC,
             neighbourhood DESC, latitude DESC, longitude DESC, room_type DESC, price DESC,
             minimum_nights DESC, number_of_reviews DESC, last_review DESC, reviews_per_month DESC,
             calculated_host_listings_count DESC, availability_365 DESC, city DESC, market DESC
) = 1
