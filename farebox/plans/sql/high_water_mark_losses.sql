, per_file AS (
    SELECT s.source_file, count(*) AS batch_trips,
           count(*) FILTER (WHERE m.mark_before IS NULL OR s.pickup_datetime > m.mark_before) AS loaded_trips
    FROM batch_survivors s JOIN batch_marks m USING (batch_month)
    GROUP BY s.source_file
),
all_files AS (
    SELECT DISTINCT source_file, regexp_extract(source_file, '(\d{4})-(\d{2})', 0) AS batch_month
    FROM (SELECT source_file FROM green_trips UNION ALL SELECT source_file FROM yellow_trips)
)
SELECT a.source_file, m.mark_before,
       coalesce(p.batch_trips, 0) AS batch_trips,
       coalesce(p.loaded_trips, 0) AS loaded_trips,
       coalesce(p.batch_trips, 0) - coalesce(p.loaded_trips, 0) AS lost_trips
FROM all_files a
LEFT JOIN per_file p USING (source_file)
LEFT JOIN batch_marks m USING (batch_month)
