SELECT
    msg_partition, msg_offset, coalesce(trip_id, '') AS trip_id, vendor_id,
    coalesce(pickup_datetime_text, '') AS pickup_datetime, coalesce(dropoff_datetime_text, '') AS dropoff_datetime,
    passenger_count::INT AS passenger_count, trip_distance, pickup_location_id, dropoff_location_id,
    payment_type::INT AS payment_type, fare_amount, tip_amount, total_amount,
    TIMESTAMP '2024-04-08 06:00:00' AS ingestion_timestamp
FROM {{judged_messages}}
WHERE is_object AND bad_field IS NULL
