-- The key and the sixteen fields of each message.
SELECT
    trip_id AS msg_key, trip_id, vendorid AS vendor_id,
    replace(strftime(tpep_pickup_datetime, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS pickup_datetime,
    replace(strftime(tpep_dropoff_datetime, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS dropoff_datetime,
    coalesce(passenger_count, 1) AS passenger_count,
    trip_distance, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, payment_type,
    fare_amount, tip_amount, tolls_amount, total_amount,
    coalesce(congestion_surcharge, 0) AS congestion_surcharge,
    coalesce(airport_fee, 0) AS airport_fee,
    '2024-04-08T06:00:00' AS ingestion_timestamp
FROM {{identified}}
WHERE dolocationid IS NOT NULL AND payment_type IS NOT NULL
