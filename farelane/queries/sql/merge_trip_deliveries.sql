WITH stored AS (
    SELECT *, (trip_id, dropoff_datetime, dropoff_location_id, coalesce(fare_amount < 0, false)) AS trip
    FROM {{stored}}
),
winners AS (
    SELECT *, (trip_id, dropoff_datetime, dropoff_location_id, coalesce(fare_amount < 0, false)) AS trip
    FROM {{delivered}}
    WHERE trip_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY trip
        ORDER BY source_path DESC, total_amount DESC, vendor_id DESC, pickup_datetime DESC, passenger_count DESC,
            trip_distance DESC, pickup_location_id DESC, payment_type DESC, fare_amount DESC, tip_amount DESC,
            borough DESC
    ) = 1
),
merged AS (
    SELECT *, 'kept' AS action
    FROM stored
    WHERE NOT EXISTS (FROM winners WHERE winners.trip IS NOT DISTINCT FROM stored.trip)
    UNION ALL BY NAME
    SELECT
        * EXCLUDE (source_path),
        TIMESTAMP '2024-04-08 06:00:00' AS ingestion_time,
        if(EXISTS (FROM stored WHERE winners.trip IS NOT DISTINCT FROM stored.trip), 'updated', 'inserted') AS action
    FROM winners
)
SELECT * EXCLUDE (trip) REPLACE (
    trip_distance::DOUBLE AS trip_distance, fare_amount::DOUBLE AS fare_amount,
    tip_amount::DOUBLE AS tip_amount, total_amount::DOUBLE AS total_amount
)
FROM merged
