, copies AS (
    SELECT source_file, n FROM (SELECT *, count(*) AS n FROM green_trips GROUP BY ALL)
    UNION ALL
    SELECT source_file, n FROM (SELECT *, count(*) AS n FROM yellow_trips GROUP BY ALL)
)
SELECT source_file,
       sum(n) AS rows,
       count(*) AS distinct_rows,
       sum(n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE n >= 2) AS rows_with_copies
FROM copies
GROUP BY source_file
