-- uses: mart_apartment
SELECT host_id, listing_id, name, room_type, city,
       avg(a.price) OVER copies AS price,
       least(min(minimum_nights) OVER copies, 365) AS min_night,
       greatest(max(maximum_nights) OVER copies, 0) AS max_night,
       coalesce(sum(availability_365) FILTER (a.price IS NOT NULL) OVER copies, 0)::BIGINT
           AS availability,
       coalesce(sum(a.number_of_reviews) OVER copies, 0)::BIGINT AS number_of_reviews,
       last_review,
       avg(a.reviews_per_month) OVER copies AS reviews_per_month
FROM mart_apartment a
WINDOW copies AS (PARTITION BY host_id, listing_id)
QUALIFY row_number() OVER (
    PARTITION BY host_id, listing_id
    ORDER BY name NULLS FIRST, room_type NULLS FIRST, city NULLS FIRST, last_review NULLS FIRST
) = 1
