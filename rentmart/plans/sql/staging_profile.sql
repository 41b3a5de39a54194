WITH cells AS (
    SELECT 'listings' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (scraped_at))::VARCHAR FROM listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (market))))
    UNION ALL
    SELECT 'listing_calendar', *
    FROM (SELECT COLUMNS(* EXCLUDE (scraped_at))::VARCHAR FROM listing_calendar)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (market))))
    UNION ALL
    SELECT 'listing_reviews', *
    FROM (SELECT COLUMNS(* EXCLUDE (scraped_at))::VARCHAR FROM listing_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (market))))
)
SELECT table_name, market, column_name, count(*) AS row_count, count(*) - count(cell) AS null_rows,
       count(DISTINCT if(is_double AND cell = '-0.0', '0.0', cell)) AS distinct_values
FROM (
    SELECT *, column_name IN ('latitude', 'longitude', 'price', 'reviews_per_month') AS is_double
    FROM cells
)
GROUP BY ALL
