SELECT trip_id, pickup_datetime, round(if(miles < 0.1, 0.1, miles)::DECIMAL(24, 10), 2)::DOUBLE AS planar_miles
FROM (
    SELECT *, 69 * sqrt((pickup_latitude - dropoff_latitude) ^ 2 + (pickup_longitude - dropoff_longitude) ^ 2) AS miles
    FROM {{geo}}
)
