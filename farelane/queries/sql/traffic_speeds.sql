WITH cells AS (
    SELECT
        coalesce(borough, 'Unknown') AS borough,
        isodow(tpep_pickup_datetime) > 5 AS is_weekend,
        hour(tpep_pickup_datetime)::INT AS hour,
        count(*) AS trips,
        list(mph ORDER BY mph) AS ranked
    FROM (SELECT *, floor(36000 * trip_distance::DECIMAL(24, 6) / seconds) / 10 AS mph FROM {{clean}})
    LEFT JOIN zones ON pulocationid = zone_id
    WHERE seconds BETWEEN 60 AND 10800 AND mph <= 80
    GROUP BY 1, 2, 3
)
SELECT
    * EXCLUDE (ranked),
    ranked[ceil(0.1 * trips)::INT] AS slow_mph,
    ranked[ceil(0.5 * trips)::INT] AS median_mph,
    ranked[ceil(0.9 * trips)::INT] AS fast_mph
FROM cells
