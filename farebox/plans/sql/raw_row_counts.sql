SELECT 'green_tripdata' AS table_name, count(*) AS row_count FROM green_loaded
UNION ALL
SELECT 'yellow_tripdata', count(*) FROM yellow_trips
