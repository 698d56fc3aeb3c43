-- The peak is found the slow way: by counting the trips under way at the start of each piece of a trip.
WITH hours AS (
    SELECT
        tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
        unnest(range(date_trunc('hour', pickup), dropoff, INTERVAL 1 HOUR)) AS hour_start
    FROM {{clean}}
    WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOUR
),
pieces AS (
    SELECT hour_start, greatest(pickup, hour_start) AS begins, least(dropoff, hour_start + INTERVAL 1 HOUR) AS ends
    FROM hours
),
peaks AS (
    SELECT hour_start, instant AS peak_time, count(*) AS peak_trips
    FROM (SELECT DISTINCT hour_start, begins AS instant FROM pieces) JOIN pieces USING (hour_start)
    WHERE begins <= instant AND instant < ends
    GROUP BY hour_start, instant
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, instant) = 1
)
SELECT
    hour_start, count(*) AS trips_under_way, peak_trips, peak_time,
    sum(date_diff('microsecond', begins, ends)) / 1e6 AS busy_seconds
FROM pieces JOIN peaks USING (hour_start)
GROUP BY ALL
