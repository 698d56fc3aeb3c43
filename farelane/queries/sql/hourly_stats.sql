SELECT
    date_trunc('hour', pickup_datetime) AS hour_start, borough,
    count(*) AS trip_count,
    sum(fare_amount)::DOUBLE AS total_fare,
    sum(tip_amount)::DOUBLE AS total_tips,
    sum(trip_distance)::DOUBLE AS total_distance,
    if(total_distance > 0, total_fare / total_distance, 0) AS avg_fare_per_mile
FROM {{stored}}
GROUP BY hour_start, borough
HAVING hour_start IS NOT NULL
