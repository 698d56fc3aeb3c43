WITH routes AS (
    SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, pulocationid, dolocationid, count(*) AS trips
    FROM {{clean}}
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start, pulocationid,
    row_number() OVER (origin ORDER BY trips DESC, dolocationid)::INT AS place,
    dolocationid, zone_name AS destination_name, trips,
    100 * trips / sum(trips) OVER origin AS share_pct
FROM routes LEFT JOIN zones ON dolocationid = zone_id
WINDOW origin AS (PARTITION BY month_start, pulocationid)
QUALIFY place <= 3
