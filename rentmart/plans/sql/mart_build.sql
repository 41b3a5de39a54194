-- uses: mart_host, mart_location, mart_apartment, mart_calendar, mart_review
-- uses: mart_longrent, mart_home_value, mart_inventory
SELECT 'host' AS table_name, count(*) AS row_count FROM mart_host
UNION ALL SELECT 'location', count(*) FROM mart_location
UNION ALL SELECT 'apartment', count(*) FROM mart_apartment
UNION ALL SELECT 'calendar', count(*) FROM mart_calendar
UNION ALL SELECT 'review', count(*) FROM mart_review
UNION ALL SELECT 'longrent', count(*) FROM mart_longrent
UNION ALL SELECT 'home_value', count(*) FROM mart_home_value
UNION ALL SELECT 'inventory', count(*) FROM mart_inventory
UNION ALL SELECT 'cities', 3
