-- uses: current_listings
SELECT l.listing_id, l.market, l.host_id, nights.*, reviews.*,
       l.number_of_reviews - reviews.review_rows AS review_gap
FROM current_listings l,
LATERAL (
    SELECT count(DISTINCT date) AS calendar_days, avg(c.price) AS avg_calendar_price
    FROM listing_calendar c
    WHERE c.listing_id = l.listing_id
) nights,
LATERAL (
    SELECT count(*) AS review_rows, min(date) AS first_review, max(date) AS last_review
    FROM listing_reviews r
    WHERE r.listing_id = l.listing_id
) reviews
