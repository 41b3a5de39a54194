SELECT listing_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM listing_calendar
WHERE listing_id IS NOT NULL
GROUP BY listing_id
QUALIFY estimated_rows >= (0.002::DOUBLE + 0.001::DOUBLE) / 2 * total_rows
