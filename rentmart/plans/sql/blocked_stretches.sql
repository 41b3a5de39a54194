-- uses: latest_nights
WITH taken AS (SELECT listing_id, date FROM latest_nights WHERE blocked),
firsts AS (SELECT * FROM taken EXCEPT SELECT listing_id, date + 1 FROM taken),
lasts AS (SELECT * FROM taken EXCEPT SELECT listing_id, date - 1 FROM taken)
SELECT f.listing_id, f.date AS first_night, min(l.date) AS last_night,
       min(l.date) - f.date + 1 AS nights
FROM firsts f
JOIN lasts l ON l.listing_id = f.listing_id AND l.date >= f.date
GROUP BY f.listing_id, f.date
