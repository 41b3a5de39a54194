SELECT listing_id, date
FROM (SELECT DISTINCT market, listing_id, date FROM listing_reviews)
