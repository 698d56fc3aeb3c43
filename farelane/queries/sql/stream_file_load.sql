SELECT
    source_file, tpep_pickup_datetime::DATE AS trip_date, count(*) AS trips, sum(total_amount) AS revenue,
    coalesce(contains(source_file, strftime(trip_date, '%Y-%m')), false) AS in_period
FROM {{clean}}
GROUP BY source_file, trip_date
