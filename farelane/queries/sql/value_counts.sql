SELECT
    column_name, column_value, count(*) AS trips,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value NULLS LAST)::INT AS place
FROM (
    SELECT 'pickup_borough' AS column_name, pickup_borough AS column_value FROM geo_trips
    UNION ALL
    SELECT 'payment_type', payment_type FROM geo_trips
)
GROUP BY column_name, column_value
