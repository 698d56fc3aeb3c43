WITH warehouse AS (FROM {{stored}} UNION ALL BY NAME FROM {{delivered}}),
sections AS (
    SELECT
        'summary' AS section, 0 AS place, count(*) AS trips, sum(total_amount)::DOUBLE AS revenue,
        avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
        min(pickup_datetime) AS first_trip, max(pickup_datetime) AS last_trip
    FROM warehouse
    UNION ALL BY NAME
    SELECT 'hourly' AS section, hour(pickup_datetime)::INT AS place, count(*) AS trips, avg(total_amount) AS avg_fare
    FROM warehouse
    WHERE pickup_datetime IS NOT NULL
    GROUP BY place
    UNION ALL BY NAME
    SELECT
        'borough' AS section,
        row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, warehouse.borough NULLS LAST)::INT AS place,
        coalesce(borough, 'Unknown') AS borough, count(*) AS trips, sum(total_amount)::DOUBLE AS revenue,
        avg(trip_distance) AS avg_distance, avg(if(fare_amount > 0, 100 * tip_amount / fare_amount, 0)) AS avg_tip_pct
    FROM warehouse
    GROUP BY warehouse.borough
    QUALIFY place <= 10
)
SELECT section, place, borough, trips, revenue, avg_fare, avg_distance, avg_tip_pct, first_trip, last_trip
FROM sections
