WITH rejected AS (FROM {{judged_messages}} WHERE NOT is_object OR bad_field IS NOT NULL),
fields AS (
    SELECT
        msg_partition, msg_offset, name, doc ->> name AS sent, lower(trim(sent, ' ')) AS plain,
        regexp_matches(name, '_amount|_distance') AS is_decimal,
        list_position(['credit card', 'cash', 'no charge', 'dispute', 'unknown'], plain) AS code,
        CASE
            WHEN plain IN ('', 'n/a') THEN NULL
            WHEN name = 'payment_type' AND code IS NOT NULL THEN code::VARCHAR
            WHEN is_decimal AND regexp_full_match(plain, '-?\d+,\d\d?') THEN replace(plain, ',', '.')
            ELSE sent
        END AS repaired,
        CASE
            WHEN is_decimal THEN try_cast(regexp_extract(repaired, '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE)
            WHEN name LIKE '%_id' THEN try_cast(regexp_extract(repaired, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
            ELSE try_cast(regexp_extract(repaired, '^(-?\d+)(\.0+)?$', 1) AS INTEGER)
        END AS number
    FROM rejected, unnest([
        'vendor_id', 'passenger_count', 'pickup_location_id', 'dropoff_location_id', 'payment_type',
        'trip_distance', 'fare_amount', 'tip_amount', 'total_amount'
    ]) AS names(name)
    WHERE is_object
), recovered AS (
    SELECT
        msg_partition, msg_offset,
        list(name ORDER BY name) FILTER (repaired IS DISTINCT FROM sent) AS repaired_fields,
        map(list(name), list(number)) AS numbers
    FROM fields
    GROUP BY msg_partition, msg_offset
    HAVING count(number) = count(repaired)
)
SELECT
    msg_partition, msg_offset,
    CASE WHEN NOT is_object THEN 'unreadable' WHEN numbers IS NULL THEN 'unrepairable' ELSE 'recovered' END AS outcome,
    repaired_fields,
    if(numbers IS NULL, NULL, coalesce(trip_id, '')) AS trip_id,
    numbers['passenger_count']::INTEGER AS passenger_count,
    numbers['payment_type']::INTEGER AS payment_type,
    numbers['trip_distance'] AS trip_distance,
    numbers['fare_amount'] AS fare_amount,
    numbers['tip_amount'] AS tip_amount,
    numbers['total_amount'] AS total_amount
FROM rejected LEFT JOIN recovered USING (msg_partition, msg_offset)
