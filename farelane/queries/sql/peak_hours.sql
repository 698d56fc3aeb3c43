WITH hours AS (
    SELECT hour(tpep_pickup_datetime)::INT AS hour, count(*) AS trips
    FROM {{clean}}
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT
    hour,
    row_number() OVER (ORDER BY trips DESC, hour)::INT AS place,
    trips,
    100 * trips / max(trips) OVER () AS volume_pct,
    place <= 5 AS is_peak,
    place = count(*) OVER () AS is_quietest
FROM hours
