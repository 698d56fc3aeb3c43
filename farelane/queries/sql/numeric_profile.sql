WITH cells AS (
    UNPIVOT (
        SELECT COLUMNS('trip_distance|fare_amount|total_amount|passenger_count|trip_duration_seconds')::DOUBLE
        FROM {{geo}}
    ) ON COLUMNS(*) INTO NAME field_name VALUE cell
)
SELECT
    field_name, min(cell) AS min_value, max(cell) AS max_value,
    round(avg(cell::DECIMAL(24, 6))::DECIMAL(30, 11), 2)::DOUBLE AS avg_value
FROM unnest(['trip_distance', 'fare_amount', 'total_amount', 'passenger_count', 'trip_duration_seconds'])
    AS fields (field_name)
LEFT JOIN cells USING (field_name)
GROUP BY field_name
