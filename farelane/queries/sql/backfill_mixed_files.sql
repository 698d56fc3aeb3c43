WITH trips AS (SELECT *, date_trunc('month', tpep_pickup_datetime)::DATE AS month_start FROM {{periods}})
SELECT
    'table' AS destination, month_start, count(*) AS trips, count(*) FILTER (ratecodeid = 1) AS standard_trips,
    sum(passenger_count)::BIGINT AS passengers, sum(airport_fee) AS airport_fees, sum(total_amount) AS revenue
FROM trips
WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
GROUP BY month_start
UNION ALL
SELECT
    'topic', month_start, count(*), NULL,
    sum(coalesce(passenger_count, 1))::BIGINT, sum(coalesce(airport_fee, 0)), sum(total_amount)
FROM trips
WHERE COLUMNS('^(vendorid|tpep_pickup_datetime|..locationid|payment_type)$') IS NOT NULL
GROUP BY month_start
