SELECT DISTINCT market, listing_id, date, available
FROM listing_calendar
WHERE listing_id IS NOT NULL
