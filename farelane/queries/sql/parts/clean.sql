-- The trips that the batch load keeps, with their whole seconds.
SELECT *, floor(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6)::BIGINT AS seconds
FROM {{meter}}
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
