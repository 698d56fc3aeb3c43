WITH loaded AS {{clean}},
sections AS (
    SELECT
        'summary' AS section, count(*) AS trips,
        min(tpep_pickup_datetime) AS first_trip, max(tpep_pickup_datetime) AS last_trip,
        coalesce(sum(total_amount), 0) AS revenue,
        coalesce(avg(total_amount), 0) AS avg_fare,
        coalesce(avg(trip_distance), 0) AS avg_distance
    FROM loaded
    UNION ALL BY NAME
    SELECT
        'hourly' AS section, hour(tpep_pickup_datetime) AS code, count(*) AS trips, avg(total_amount) AS avg_fare,
        (20 * count(*) // max(count(*)) OVER ())::INT AS bar
    FROM loaded
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY code
    UNION ALL BY NAME
    SELECT
        'payment' AS section, payment_type AS code, coalesce(name, 'Unknown') AS label, count(*) AS trips,
        sum(total_amount) AS revenue, avg(tip_amount) AS avg_tip
    FROM loaded LEFT JOIN {{payment_names}} AS names ON payment_type = names.code
    GROUP BY payment_type, name
)
SELECT section, code, label, trips, revenue, avg_fare, avg_distance, avg_tip, first_trip, last_trip, bar
FROM sections
