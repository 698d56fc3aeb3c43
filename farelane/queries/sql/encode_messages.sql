SELECT msg_key, to_json(struct_pack(
    trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pickup_location_id, dropoff_location_id, payment_type, fare_amount, tip_amount, total_amount
))::VARCHAR AS msg_value
FROM {{published}}
