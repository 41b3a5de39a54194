-- uses: mart_apartment, apartment_job
SELECT *
FROM (
    SELECT city, count(*) AS rows_before, avg(price) AS price_before
    FROM mart_apartment
    GROUP BY city
) mart,
LATERAL (
    SELECT count(*) AS rows_after, avg(price) AS price_after,
           count(*) FILTER (availability > 365) AS over_a_year
    FROM apartment_job merged
    WHERE merged.city = mart.city
)
