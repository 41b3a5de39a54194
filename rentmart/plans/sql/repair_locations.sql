-- uses: latest_listings
WITH stated AS (
    SELECT id, market, neighbourhood,
           if(is_stated, latitude, NULL) AS y, if(is_stated, longitude, NULL) AS x
    FROM (SELECT *, abs(latitude) + abs(longitude) > 0 AS is_stated FROM latest_listings)
), centred AS (
    SELECT *, median(y) OVER (PARTITION BY market) AS north,
           median(x) OVER (PARTITION BY market) AS east
    FROM stated
), turned AS (
    SELECT *, coalesce(abs(x - north) <= 10 AND abs(y - east) <= 10
                       AND NOT (abs(y - north) <= 10 AND abs(x - east) <= 10), false) AS swapped,
           if(swapped, x, y) AS lat, if(swapped, y, x) AS lon
    FROM centred
), named AS (
    SELECT id, market, swapped, neighbourhood, coalesce(trim(neighbourhood, ' '), '') = '' AS blank,
           if(abs(lat) <= 90 AND abs(lon) <= 180, lat, NULL) AS latitude,
           if(abs(lat) <= 90 AND abs(lon) <= 180, lon, NULL) AS longitude,
           (SELECT min(n.neighbourhood) FROM neighbourhoods n
            WHERE n.market = t.market AND trim(n.neighbourhood, ' ') <> ''
              AND lower(trim(n.neighbourhood, ' ')) = lower(trim(t.neighbourhood, ' '))) AS listed
    FROM turned t
), borrowed AS (
    SELECT a.id, b.listed AS nearest
    FROM named a
    JOIN named b ON a.market = b.market
    WHERE a.blank AND b.listed IS NOT NULL AND a.latitude IS NOT NULL AND b.latitude IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY a.id ORDER BY round(2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ** 2)))), b.id)
)
SELECT id AS listing_id, market, latitude, longitude, swapped,
       if(blank, "nearest", coalesce(listed, neighbourhood)) AS neighbourhood,
       CASE WHEN listed IS NOT NULL THEN 'listed' WHEN NOT blank THEN 'unlisted'
            WHEN "nearest" IS NOT NULL THEN 'nearest' ELSE 'unknown' END AS source
FROM named LEFT JOIN borrowed USING (id)
