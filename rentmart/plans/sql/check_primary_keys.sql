-- uses: mart_apartment, apartment_job, mart_host, host_job
WITH keys AS (
    SELECT 'apartment' AS table_name, [host_id, listing_id] AS parts FROM mart_apartment
    UNION ALL SELECT 'cleansed_apartment', [host_id, listing_id] FROM apartment_job
    UNION ALL SELECT 'host', [host_id] FROM mart_host
    UNION ALL SELECT 'cleansed_host', [host_id] FROM host_job
)
SELECT table_name, count(parts) AS row_count, count(DISTINCT parts) AS distinct_keys,
       count(*) FILTER (list_count(parts) < len(parts)) AS null_key_rows,
       count(parts) = count(DISTINCT parts) AS is_unique
FROM (VALUES ('apartment'), ('cleansed_apartment'), ('host'), ('cleansed_host')) t(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
