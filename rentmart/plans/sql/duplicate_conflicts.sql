-- uses: mart_apartment
WITH per_key AS (
    SELECT column_name, count(*) AS n, count(cell) AS filled, count(DISTINCT cell) AS different
    FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_apartment)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (host_id, listing_id))))
    GROUP BY column_name, host_id, listing_id
)
SELECT column_name, count(*) FILTER (n > 1) AS duplicated_keys,
       count(*) FILTER (different > 1) AS conflicting_keys,
       count(*) FILTER (filled > 0 AND filled < n) AS partly_null_keys
FROM unnest([
    'city', 'name', 'room_type', 'price', 'minimum_nights', 'maximum_nights', 'availability_365',
    'number_of_reviews', 'last_review', 'reviews_per_month'
]) compared(column_name)
LEFT JOIN per_key USING (column_name)
GROUP BY column_name
