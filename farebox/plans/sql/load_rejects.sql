SELECT
    source_file,
    failed_column,
    CASE failed_column
        WHEN 'VendorID' THEN CAST(VendorID AS VARCHAR)
        WHEN 'lpep_pickup_datetime' THEN lpep_pickup_datetime
        WHEN 'lpep_dropoff_datetime' THEN lpep_dropoff_datetime
        WHEN 'RatecodeID' THEN CAST(RatecodeID AS VARCHAR)
        WHEN 'passenger_count' THEN CAST(passenger_count AS VARCHAR)
        WHEN 'payment_type' THEN CAST(payment_type AS VARCHAR)
        WHEN 'trip_type' THEN CAST(trip_type AS VARCHAR)
    END AS raw_value
FROM green_checked
WHERE failed_column IS NOT NULL
