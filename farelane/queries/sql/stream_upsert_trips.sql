SELECT
    trip_id, dropoff_datetime_text AS dropoff_datetime, dropoff_location_id, is_refund,
    fare_amount, tip_amount, total_amount, msg_timestamp AS updated_at, count(*) OVER trip AS versions
FROM (SELECT *, coalesce(fare_amount < 0, false) AS is_refund FROM {{messages}})
WHERE trip_id <> '' AND json_type(doc, 'trip_id') = 'VARCHAR'
WINDOW trip AS (PARTITION BY trip_id, dropoff_datetime_text, dropoff_location_id, is_refund)
QUALIFY row_number() OVER (trip ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
