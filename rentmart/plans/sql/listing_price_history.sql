WITH captures AS (
    SELECT id, scraped_at, price, minimum_nights
    FROM listings
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, scraped_at ORDER BY price DESC, minimum_nights DESC
    ) = 1
),
changes AS (
    SELECT *
    FROM captures
    WINDOW timeline AS (PARTITION BY id ORDER BY scraped_at)
    QUALIFY row_number() OVER timeline = 1
         OR price IS DISTINCT FROM lag(price) OVER timeline
         OR minimum_nights IS DISTINCT FROM lag(minimum_nights) OVER timeline
)
SELECT id AS listing_id, row_number() OVER timeline AS version, price, minimum_nights,
       scraped_at AS valid_from, lead(scraped_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY scraped_at)
