-- Each message with the first number that the warehouse consumer cannot store.
SELECT *, CASE
    WHEN vendor_id_text IS NOT NULL AND vendor_id IS NULL THEN 'vendor_id'
    WHEN passenger_count_text IS NOT NULL AND try_cast(passenger_count AS INT) IS NULL THEN 'passenger_count'
    WHEN pickup_location_id_text IS NOT NULL AND pickup_location_id IS NULL THEN 'pickup_location_id'
    WHEN dropoff_location_id_text IS NOT NULL AND dropoff_location_id IS NULL THEN 'dropoff_location_id'
    WHEN payment_type_text IS NOT NULL AND try_cast(payment_type AS INT) IS NULL THEN 'payment_type'
    WHEN trip_distance_text IS NOT NULL AND trip_distance IS NULL THEN 'trip_distance'
    WHEN fare_amount_text IS NOT NULL AND fare_amount IS NULL THEN 'fare_amount'
    WHEN tip_amount_text IS NOT NULL AND tip_amount IS NULL THEN 'tip_amount'
    WHEN total_amount_text IS NOT NULL AND total_amount IS NULL THEN 'total_amount'
END AS bad_field
FROM {{messages}}
