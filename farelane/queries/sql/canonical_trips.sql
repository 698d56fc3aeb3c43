WITH stacked AS (
    SELECT 'meter_trips' AS source_table, * RENAME (
        vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
        ratecodeid AS ratecode_id, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id
    )
    FROM {{meter}}
    UNION ALL BY NAME
    SELECT
        'stored_trips' AS source_table,
        * REPLACE (try_cast(regexp_extract(vendor_id, '^[0-9]+$') AS BIGINT) AS vendor_id)
    FROM {{stored}}
    UNION ALL BY NAME
    SELECT
        'geo_trips' AS source_table,
        * REPLACE (
            pickup_time AS pickup_datetime,
            dropoff_time AS dropoff_datetime,
            list_position(['brindlewick meters', 'tarnhollow cab systems'], lower(trim(vendor_id, ' '))) AS vendor_id,
            list_position(['credit card', 'cash', 'no charge', 'dispute', 'unknown'], lower(trim(payment_type, ' ')))
                AS payment_type
        ),
        pickup_borough AS borough,
        list_position(
            ['standard rate', 'airport flat', 'cross river', 'out of town', 'negotiated fare'],
            lower(trim(rate_code, ' '))
        ) AS ratecode_id
    FROM {{geo}}
)
SELECT
    source_table, nullif(trip_id, '') AS trip_id, vendor_id, pickup_datetime, dropoff_datetime, ingestion_time,
    passenger_count, payment_type, ratecode_id, trip_duration_seconds, pickup_location_id, dropoff_location_id,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag, nullif(borough, '') AS borough,
    nullif(dropoff_borough, '') AS dropoff_borough, nullif(pickup_zone, '') AS pickup_zone,
    nullif(trip_type, '') AS trip_type, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge, congestion_surcharge, airport_fee, total_amount,
    pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude
FROM stacked
