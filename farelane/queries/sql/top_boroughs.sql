SELECT
    row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, stored.borough NULLS LAST)::INT AS place,
    coalesce(borough, 'Unknown') AS borough,
    count(*) AS trips,
    sum(total_amount)::DOUBLE AS revenue,
    avg(trip_distance) AS avg_distance,
    avg(if(fare_amount > 0, 100 * tip_amount / fare_amount, 0)) AS avg_tip_pct
FROM {{stored}} AS stored
GROUP BY stored.borough
QUALIFY place <= 10
