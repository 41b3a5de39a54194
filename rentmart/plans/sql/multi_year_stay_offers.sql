SELECT market, count(*) AS listings, count(*) FILTER (ever) AS ever_multi_year,
       count(*) FILTER (throughout) AS always_multi_year, max(longest) AS longest_stay
FROM (
    SELECT market, bool_or(maximum_nights > 1095) AS ever,
           bool_and(maximum_nights > 1095) AS throughout, max(maximum_nights) AS longest
    FROM listing_calendar
    WHERE listing_id IS NOT NULL
    GROUP BY market, listing_id
)
GROUP BY market
