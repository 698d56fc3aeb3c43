WITH deliveries AS {{delivered}},
days AS (
    SELECT
        pickup_datetime::DATE AS trip_date, borough,
        count(*) AS total_trips,
        sum(total_amount)::DOUBLE AS total_revenue,
        avg(trip_distance) AS avg_trip_distance,
        avg(if(fare_amount > 0, 100 * tip_amount / fare_amount, 0)) AS avg_tip_percentage
    FROM (FROM {{stored}} UNION ALL BY NAME FROM deliveries)
    GROUP BY ALL
)
SELECT *, EXISTS (FROM deliveries WHERE pickup_datetime::DATE = trip_date) AS refreshed
FROM days
WHERE trip_date IS NOT NULL
