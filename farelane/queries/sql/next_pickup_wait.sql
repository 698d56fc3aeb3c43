WITH used AS (
    FROM {{clean}}
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
), waits AS (
    SELECT
        ended.dolocationid AS zone_id, hour(ended.tpep_dropoff_datetime)::INTEGER AS hour,
        date_diff('microsecond', ended.tpep_dropoff_datetime, next.tpep_pickup_datetime) // 1000000 AS wait
    FROM used AS ended
    ASOF LEFT JOIN used AS next
        ON next.pulocationid = ended.dolocationid AND next.tpep_pickup_datetime > ended.tpep_dropoff_datetime
)
SELECT
    zone_id, hour, count(*) AS dropoffs, count(wait) AS followed,
    list(wait ORDER BY wait)[(followed + 1) // 2] AS median_wait_seconds,
    list(wait ORDER BY wait)[(9 * followed + 9) // 10] AS p90_wait_seconds
FROM waits
GROUP BY zone_id, hour
