SELECT
    * EXCLUDE (ingestion_time) REPLACE (
        trip_distance::DOUBLE AS trip_distance, fare_amount::DOUBLE AS fare_amount,
        tip_amount::DOUBLE AS tip_amount, total_amount::DOUBLE AS total_amount
    ),
    min(ingestion_time) AS ingestion_time,
    count(*) AS copies
FROM {{stored}}
GROUP BY ALL
