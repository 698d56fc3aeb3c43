WITH boxes AS (SELECT zone_id, [x FOR x IN [COLUMNS('^(.*itude)$')] IF NOT isnan(x)][1] AS "\1" FROM zones)
SELECT
    trip_id, pickup_datetime,
    (SELECT min(zone_id) FROM boxes
        WHERE pickup_latitude BETWEEN min_latitude AND max_latitude
            AND pickup_longitude BETWEEN min_longitude AND max_longitude) AS pickup_location_id,
    (SELECT min(zone_id) FROM boxes
        WHERE dropoff_latitude BETWEEN min_latitude AND max_latitude
            AND dropoff_longitude BETWEEN min_longitude AND max_longitude) AS dropoff_location_id
FROM {{geo}}
