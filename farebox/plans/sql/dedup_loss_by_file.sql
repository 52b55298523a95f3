, file_rows AS (
    SELECT source_file,
           CASE WHEN failed_column IS NOT NULL THEN 'rejected'
                WHEN VendorID IS NULL THEN 'no_vendor' ELSE 'staged' END AS status,
           VendorID AS v, pickup_ts AS p, PULocationID AS z
    FROM green_checked
    UNION ALL
    SELECT source_file, CASE WHEN VendorID IS NULL THEN 'no_vendor' ELSE 'staged' END,
           VendorID, pickup_ts, PULocationID
    FROM yellow_rows
),
per_file AS (
    SELECT source_file,
           count(*) AS raw_rows,
           count(*) FILTER (WHERE status = 'rejected') AS rejected_rows,
           count(*) FILTER (WHERE status = 'no_vendor') AS no_vendor_rows,
           count(*) FILTER (WHERE status = 'staged') AS staged_rows,
           count(DISTINCT {'v': v, 'p': p, 'z': z}) FILTER (WHERE status = 'staged') AS distinct_keys
    FROM file_rows
    GROUP BY source_file
)
SELECT *, staged_rows - distinct_keys AS duplicate_rows FROM per_file
