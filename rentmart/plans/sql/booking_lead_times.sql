WITH captures AS (
    SELECT listing_id, date, scraped_at, bool_or(available) AS is_open
    FROM listing_calendar
    WHERE listing_id IS NOT NULL AND date IS NOT NULL AND available IS NOT NULL
    GROUP BY ALL
), bookings AS (
    SELECT listing_id, date, lag(scraped_at) OVER night AS last_open_at, scraped_at AS blocked_at
    FROM captures
    WINDOW night AS (PARTITION BY listing_id, date ORDER BY scraped_at)
    QUALIFY NOT is_open AND lag(is_open) OVER night
)
SELECT *, (epoch(date) / 86400 - floor(epoch(blocked_at) / 86400))::BIGINT AS lead_days,
       (epoch(date) / 86400 - floor(epoch(last_open_at) / 86400))::BIGINT AS max_lead_days
FROM bookings
