WITH trips AS {{clean}},
ends AS (
    SELECT pulocationid AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, -1 AS flow FROM trips
    UNION ALL
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM trips
)
SELECT
    zone_id, hour_start,
    count(*) FILTER (flow = -1) AS pickups,
    count(*) FILTER (flow = 1) AS dropoffs,
    sum(flow)::BIGINT AS net_flow,
    (sum(sum(flow)) OVER (PARTITION BY zone_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM ends
WHERE zone_id IS NOT NULL AND hour_start IS NOT NULL
GROUP BY zone_id, hour_start
