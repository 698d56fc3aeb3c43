WITH trips AS (
    SELECT
        clean.*, coalesce(borough, 'Unknown') AS borough,
        isodow(tpep_pickup_datetime) AS weekday, hour(tpep_pickup_datetime) AS hour,
        payment_type = 1 AND tip_amount IS NOT NULL AS tip_recorded
    FROM {{clean}} AS clean LEFT JOIN zones ON pulocationid = zone_id
    WHERE tpep_pickup_datetime IS NOT NULL
),
grid AS (
    SELECT borough, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour
    FROM (SELECT borough, unnest(range(168)) AS slot FROM (SELECT DISTINCT borough FROM trips))
)
SELECT
    grid.*,
    count(total_amount) AS trips,
    avg(total_amount) AS avg_fare,
    100 * sum(tip_amount) FILTER (tip_recorded) / sum(fare_amount) FILTER (tip_recorded) AS card_tip_pct
FROM grid LEFT JOIN trips USING (borough, weekday, hour)
GROUP BY ALL
