SELECT * EXCLUDE (source_file, seconds) RENAME (
    vendorid AS vendor_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    ratecodeid AS ratecode_id,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id
)
FROM {{clean}}
