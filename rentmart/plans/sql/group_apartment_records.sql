-- uses: mart_apartment
SELECT host_id, listing_id, count(*) AS record_count,
       list(
           struct_pack(
               name, room_type, city, price, min_night := minimum_nights,
               max_night := maximum_nights, availability := availability_365, number_of_reviews,
               last_review, reviews_per_month
           )
           ORDER BY name NULLS FIRST, room_type NULLS FIRST, city NULLS FIRST, price NULLS FIRST,
                    minimum_nights NULLS FIRST, maximum_nights NULLS FIRST,
                    availability_365 NULLS FIRST, number_of_reviews NULLS FIRST,
                    last_review NULLS FIRST, reviews_per_month NULLS FIRST
       ) AS records
FROM mart_apartment
GROUP BY host_id, listing_id
