WITH boxes (priority, name, south, north, west, east) AS (VALUES
    (1, 'Manhattan', 40.700, 40.800, -74.020, -73.920),
    (2, 'Brooklyn', 40.570, 40.740, -74.040, -73.830),
    (3, 'Queens', 40.540, 40.800, -73.960, -73.700),
    (4, 'Bronx', 40.785, 40.915, -73.933, -73.765),
    (5, 'Staten Island', 40.490, 40.650, -74.260, -74.050)
),
tagged AS (
    SELECT
        trip_id, pickup_borough,
        (SELECT arg_min(name, priority) FROM boxes
            WHERE pickup_latitude BETWEEN south AND north AND pickup_longitude BETWEEN west AND east) AS pickup_tag,
        (SELECT arg_min(name, priority) FROM boxes
            WHERE dropoff_latitude BETWEEN south AND north AND dropoff_longitude BETWEEN west AND east) AS dropoff_tag
    FROM {{geo}}
)
SELECT *, lower(trim(pickup_borough, ' ')) = lower(pickup_tag) AS label_agrees FROM tagged
