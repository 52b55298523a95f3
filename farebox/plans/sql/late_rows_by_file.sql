, file_pickups AS (
    SELECT source_file, pickup,
           CAST(strptime(regexp_extract(source_file, '(\d{4})-(\d{2})', 0) || '-01', '%Y-%m-%d') AS TIMESTAMP) AS m0
    FROM lake_rows
)
SELECT source_file,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE pickup < m0) AS before_month,
       count(*) FILTER (WHERE pickup >= m0 + INTERVAL 1 MONTH) AS after_month,
       count(*) FILTER (WHERE pickup IS NULL) AS no_pickup,
       min(pickup) AS earliest_pickup,
       max(pickup) AS latest_pickup
FROM file_pickups
GROUP BY source_file
