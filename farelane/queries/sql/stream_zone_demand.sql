SELECT
    time_bucket(INTERVAL 5 MINUTE, pickup_datetime) - to_minutes(minutes_back) AS window_start,
    pickup_location_id AS zone_id, zone_name, zones.borough,
    count(*) AS trips,
    coalesce(sum(total_amount), 0) AS revenue
FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM {{messages}})
LEFT JOIN zones ON pickup_location_id = zones.zone_id
WHERE pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY ALL
