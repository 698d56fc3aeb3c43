SELECT
    tpep_pickup_datetime::DATE AS trip_date,
    count(*) FILTER (by_batch AND by_message) AS in_both,
    count(*) FILTER (NOT by_message) AS batch_only,
    count(*) FILTER (NOT by_batch) AS stream_only,
    coalesce(sum(total_amount) FILTER (by_batch), 0) AS batch_revenue,
    coalesce(sum(total_amount) FILTER (by_message), 0) AS stream_revenue
FROM (
    SELECT
        *,
        coalesce(total_amount > 0 AND trip_distance > 0 AND fare_amount > 0, false) AS by_batch,
        vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
            AND dolocationid IS NOT NULL AND payment_type IS NOT NULL AS by_message
    FROM {{meter}}
)
WHERE by_batch OR by_message
GROUP BY ALL
