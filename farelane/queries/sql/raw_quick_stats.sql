SELECT
    count(*) AS total_records,
    min(tpep_pickup_datetime) AS first_pickup,
    max(tpep_pickup_datetime) AS last_pickup,
    avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance,
    avg(tip_amount) AS avg_tip,
    coalesce(sum(total_amount), 0) AS total_revenue
FROM {{meter}}
