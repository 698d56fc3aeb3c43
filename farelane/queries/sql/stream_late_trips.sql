SELECT
    date_trunc('hour', pickup_datetime) AS hour_start,
    CASE
        WHEN pickup_datetime IS NULL OR ingestion_time IS NULL THEN 'undated'
        WHEN pickup_datetime > ingestion_time THEN 'future'
        WHEN ingestion_time > date_trunc('hour', pickup_datetime) + INTERVAL 3 HOUR THEN 'late'
        ELSE 'on_time'
    END AS arrival,
    count(*) AS trips,
    coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM {{stored}}
GROUP BY ALL
