SELECT
    msg_partition, msg_offset, coalesce(trip_id, '') AS trip_id, coalesce(vendor_id_text, '') AS vendor_id,
    pickup_datetime, dropoff_datetime, passenger_count::INT AS passenger_count, trip_distance,
    pickup_location_id, dropoff_location_id, coalesce(payment_type_text, '') AS payment_type,
    fare_amount, tip_amount, total_amount, coalesce(borough, '') AS borough,
    TIMESTAMP '2024-04-08 06:00:00' AS ingestion_time
FROM {{messages}}
WHERE is_object
    AND (pickup_datetime_text IS NULL OR pickup_datetime IS NOT NULL)
    AND (dropoff_datetime_text IS NULL OR dropoff_datetime IS NOT NULL)
    AND (passenger_count_text IS NULL OR try_cast(passenger_count AS INT) IS NOT NULL)
    AND (pickup_location_id_text IS NULL OR pickup_location_id IS NOT NULL)
    AND (dropoff_location_id_text IS NULL OR dropoff_location_id IS NOT NULL)
    AND (trip_distance_text IS NULL OR trip_distance IS NOT NULL)
    AND (fare_amount_text IS NULL OR fare_amount IS NOT NULL)
    AND (tip_amount_text IS NULL OR tip_amount IS NOT NULL)
    AND (total_amount_text IS NULL OR total_amount IS NOT NULL)
