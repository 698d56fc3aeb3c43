WITH measured AS (
    SELECT
        source_file AS file,
        unnest(['trip_distance', 'fare_amount', 'total_amount', 'passenger_count', 'trip_duration_seconds']) AS measure,
        unnest([
            trip_distance, fare_amount, total_amount, passenger_count,
            floor(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 1e6)
        ]) AS value
    FROM {{periods}}
    WHERE total_amount > 0 AND trip_distance > 0 AND fare_amount > 0
), files AS (
    SELECT file AS source_file, lag(file) OVER (ORDER BY file) AS previous_file
    FROM measured
    GROUP BY file
    QUALIFY previous_file IS NOT NULL
), gaps AS (
    SELECT
        source_file, measure, previous_file, value,
        count(value) FILTER (file = source_file) OVER pair AS n,
        count(value) FILTER (file = previous_file) OVER pair AS m,
        abs(
            count(value) FILTER (file = source_file) OVER (pair ORDER BY value) * m
            - count(value) FILTER (file = previous_file) OVER (pair ORDER BY value) * n
        ) AS gap
    FROM files JOIN measured ON file IN (source_file, previous_file)
    WINDOW pair AS (PARTITION BY source_file, measure)
)
SELECT
    source_file, measure, previous_file, n AS trips, m AS previous_trips,
    gap / nullif(n * m, 0) AS max_gap,
    if(n * m > 0, value, NULL) AS gap_at,
    max_gap > 1.63 * sqrt((n + m) / nullif(n * m, 0)) AS shifted
FROM gaps
QUALIFY row_number() OVER (PARTITION BY source_file, measure ORDER BY gap DESC, value) = 1
