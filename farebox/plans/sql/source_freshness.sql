, newest AS (
    SELECT 'green' AS service_type, max(pickup_ts) AS newest_pickup FROM green_parsed
    UNION ALL
    SELECT 'yellow', make_timestamp(max(tpep_pickup_datetime) // 1000) FROM yellow_trips
),
aged AS (
    SELECT service_type, newest_pickup,
           date_diff('microsecond', newest_pickup, TIMESTAMP '2019-08-01 00:00:00') / 3600000000.0 AS age_hours
    FROM newest
)
SELECT service_type, newest_pickup, age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error'
            WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM aged
