-- uses: apartment_job, mart_host, mart_calendar, mart_review, mart_location
WITH keys AS (
    SELECT 'apartment' AS side, host_id AS k FROM apartment_job
    UNION ALL SELECT 'host', host_id FROM mart_host
    UNION ALL SELECT 'calendar', listing_id FROM mart_calendar
    UNION ALL SELECT 'review', listing_id FROM mart_review
    UNION ALL SELECT 'location', listing_id FROM mart_location
)
SELECT child || '_' || parent AS relation,
       (SELECT count(*) FROM keys WHERE side = child) AS child_rows,
       (SELECT count(*) FROM keys WHERE side = child AND k IS NULL) AS null_child_rows,
       (SELECT count(*) FROM keys WHERE side = parent AND k IS NULL) AS null_parent_rows,
       (SELECT count(k) FROM keys c
        WHERE side = child AND NOT EXISTS (SELECT 1 FROM keys WHERE side = parent AND k = c.k)
       ) AS orphan_rows,
       (SELECT count(k) FROM keys
        WHERE side = child AND k NOT IN (SELECT k FROM keys WHERE side = parent)
       ) AS not_in_rows
FROM (
    VALUES ('apartment', 'host'), ('host', 'apartment'),
           ('calendar', 'location'), ('review', 'location')
) relations(child, parent)
