WITH pickups AS (
    SELECT
        pickup_location_id AS zone_id, pickup_datetime AS time,
        time > lag(time) OVER (PARTITION BY zone_id ORDER BY time) + INTERVAL 10 MINUTE AS follows_gap
    FROM {{messages}}
    WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
)
SELECT zone_id, min(time) AS first_pickup, max(time) AS last_pickup, count(*) AS trips
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY zone_id ORDER BY time) AS spell FROM pickups)
GROUP BY zone_id, spell
