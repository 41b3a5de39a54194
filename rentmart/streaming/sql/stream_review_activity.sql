SELECT market, date_trunc('week', date)::DATE AS week_start, count(*) AS review_rows,
       count(DISTINCT (listing_id, date)) AS review_days, count(DISTINCT listing_id) AS listings
FROM listing_reviews
WHERE listing_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
