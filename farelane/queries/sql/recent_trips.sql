SELECT
    place, trip_id, pickup_datetime, borough,
    round(coalesce(trip_distance, 0), 2)::DOUBLE AS trip_distance,
    round(coalesce(total_amount, 0), 2)::DOUBLE AS total_amount,
    payment_type
FROM (
    SELECT *, row_number() OVER (
        ORDER BY ingestion_time DESC NULLS LAST, trip_id, pickup_datetime, borough, trip_distance, total_amount,
            payment_type
    )::INT AS place
    FROM {{stored}}
)
WHERE place <= 10
