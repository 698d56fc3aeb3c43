-- Each message with its top-level trip fields as text.
SELECT
    *,
    doc IS NOT NULL AS is_object,
    doc ->> 'trip_id' AS trip_id,
    doc ->> 'borough' AS borough,
    doc ->> 'pickup_datetime' AS pickup_datetime_text,
    doc ->> 'dropoff_datetime' AS dropoff_datetime_text,
    doc ->> 'vendor_id' AS vendor_id_text,
    doc ->> 'passenger_count' AS passenger_count_text,
    doc ->> 'pickup_location_id' AS pickup_location_id_text,
    doc ->> 'dropoff_location_id' AS dropoff_location_id_text,
    doc ->> 'payment_type' AS payment_type_text,
    doc ->> 'trip_distance' AS trip_distance_text,
    doc ->> 'fare_amount' AS fare_amount_text,
    doc ->> 'tip_amount' AS tip_amount_text,
    doc ->> 'total_amount' AS total_amount_text
FROM (
    SELECT *, CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{') THEN msg_value END AS doc
    FROM trip_messages
)
