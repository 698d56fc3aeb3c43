-- The deliveries' warehouse columns, with NaN as null and amounts as exact decimals.
SELECT
    trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
    try_cast(trip_distance AS DECIMAL(24, 6)) AS trip_distance,
    pickup_location_id, dropoff_location_id, payment_type,
    try_cast(COLUMNS('^((?:fare|tip|total)_amount)$') AS DECIMAL(24, 6)) AS "\1",
    borough, source_path
FROM processed_trips
