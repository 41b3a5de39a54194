-- uses: mart_host
SELECT host_id, first(host_name ORDER BY host_name NULLS FIRST) AS host_name,
       coalesce(sum(listings_count), 0)::BIGINT AS listings_count
FROM mart_host
GROUP BY host_id
