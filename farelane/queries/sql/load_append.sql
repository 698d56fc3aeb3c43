SELECT * EXCLUDE (source_path) REPLACE (
    trip_distance::DOUBLE AS trip_distance, fare_amount::DOUBLE AS fare_amount,
    tip_amount::DOUBLE AS tip_amount, total_amount::DOUBLE AS total_amount
)
FROM (
    FROM {{stored}}
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2024-04-08 06:00:00' AS ingestion_time FROM {{delivered}}
)
