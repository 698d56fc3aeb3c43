SELECT
    count(*) AS total_trips,
    coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue,
    coalesce(avg(trip_distance), 0) AS avg_distance,
    coalesce(avg(total_amount), 0) AS avg_fare,
    min(pickup_datetime) AS first_trip,
    max(pickup_datetime) AS last_trip
FROM {{stored}}
