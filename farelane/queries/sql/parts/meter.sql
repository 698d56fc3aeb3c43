-- The monthly files with NaN as null. A comparison with NaN would be folded away by Parquet statistics.
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    [x FOR x IN [trip_distance] IF NOT isnan(x)][1] AS trip_distance,
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type,
    [x FOR x IN [COLUMNS('^(.*_amount|extra|mta_tax|.*_surcharge|airport_fee)$')] IF NOT isnan(x)][1] AS "\1",
    source_file
FROM meter_trips
