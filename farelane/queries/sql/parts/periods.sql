-- The current and the archived monthly files in the same columns and types.
FROM {{meter}}
UNION ALL BY NAME
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, pulocationid, dolocationid,
    payment_type, source_file, trip_type,
    if(passenger_count % 1 = 0, try_cast(passenger_count AS BIGINT), NULL) AS passenger_count,
    if(ratecodeid % 1 = 0, try_cast(ratecodeid AS BIGINT), NULL) AS ratecodeid,
    [x FOR x IN [COLUMNS('^(.*_amount|extra|mta_tax|.*_surcharge|trip_distance)$')] IF NOT isnan(x)][1] AS "\1"
FROM archive_trips
