SELECT listing_id, date, NOT bool_or(available) AS blocked, coalesce(max(price), 0) AS worth
FROM (
    SELECT *
    FROM listing_calendar
    WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY listing_id, date)
)
GROUP BY listing_id, date
