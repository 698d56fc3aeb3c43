WITH routes AS (
    SELECT
        pulocationid, dolocationid, count(*) AS trips, sum(total_amount) AS revenue,
        avg(trip_distance) AS avg_distance, count(*) FILTER (seconds > 0) AS timed_trips,
        list(seconds ORDER BY seconds) FILTER (seconds > 0) AS ranked
    FROM {{clean}}
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ranked),
    ranked[ceil(0.5 * timed_trips)::INT] AS median_seconds,
    ranked[ceil(0.9 * timed_trips)::INT] AS p90_seconds
FROM routes
