WITH placed AS (
    SELECT
        *,
        (row_number() OVER in_file - 1) // 1000 AS batch_in_file,
        vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
            AND dolocationid IS NOT NULL AND payment_type IS NOT NULL AS is_sent
    FROM {{meter}}
    WINDOW in_file AS (
        PARTITION BY source_file
        ORDER BY
            tpep_pickup_datetime, vendorid, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
            store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
            tolls_amount, improvement_surcharge, total_amount
    )
)
SELECT
    row_number() OVER (ORDER BY source_file, batch_in_file) AS batch_no,
    source_file,
    TIMESTAMP '2024-04-08 06:00:00' + to_milliseconds(100 * (batch_no - 1)) AS due_at,
    count(*) FILTER (is_sent) AS sent,
    count(*) FILTER (NOT is_sent) AS failed,
    min(tpep_pickup_datetime) FILTER (is_sent) AS first_pickup,
    max(tpep_pickup_datetime) FILTER (is_sent) AS last_pickup,
    coalesce(sum(total_amount) FILTER (is_sent), 0) AS revenue
FROM placed
GROUP BY source_file, batch_in_file
