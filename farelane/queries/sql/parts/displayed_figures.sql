-- The warehouse's rounded figures overall and by each thing that the dashboard groups on.
SELECT
    CASE grouping(hour, payment_type, time, borough)
        WHEN 7 THEN 'hourly' WHEN 11 THEN 'payment' WHEN 13 THEN 'timeseries' WHEN 14 THEN 'borough' ELSE 'summary'
    END AS section,
    hour, payment_type, time, borough,
    count(*) AS trips,
    round(coalesce(sum(total_amount), 0), 2)::DOUBLE AS revenue,
    round(coalesce(avg(total_amount), 0)::DECIMAL(30, 11), 2)::DOUBLE AS avg_fare,
    round(coalesce(avg(trip_distance), 0)::DECIMAL(30, 11), 2)::DOUBLE AS avg_distance,
    round(coalesce(avg(tip_amount), 0)::DECIMAL(30, 11), 2)::DOUBLE AS avg_tip
FROM (SELECT *, hour(pickup_datetime)::INT AS hour, date_trunc('hour', pickup_datetime) AS time FROM {{stored}})
GROUP BY GROUPING SETS ((), (hour), (payment_type), (time), (borough))
