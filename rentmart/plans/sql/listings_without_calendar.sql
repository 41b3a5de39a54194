SELECT market, id AS listing_id, count(*) AS listing_rows,
       EXISTS (SELECT 1 FROM listing_calendar c WHERE c.listing_id = l.id) AS in_other_market
FROM listings l
WHERE id IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM listing_calendar c WHERE c.listing_id = l.id AND c.market = l.market
  )
GROUP BY market, id
