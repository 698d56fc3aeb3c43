WITH lags AS (
    SELECT *, floor(date_diff('microsecond', dropoff_datetime, ingestion_time) / 1e6)::BIGINT AS seconds
    FROM stored_trips
    WHERE seconds IS NOT NULL
),
groups AS (
    SELECT
        ingestion_time::DATE AS ingestion_date, vendor_id, count(*) AS trips,
        count(*) FILTER (seconds < 0) AS early_trips,
        list(seconds ORDER BY seconds) FILTER (seconds >= 0) AS ranked
    FROM lags
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ranked),
    ranked[ceil(0.5 * len(ranked))::INT] AS p50_seconds,
    ranked[ceil(0.95 * len(ranked))::INT] AS p95_seconds,
    ranked[-1] AS max_seconds
FROM groups
