WITH trips AS (SELECT *, round(100 * fare_amount::DECIMAL(24, 6))::BIGINT AS fare_cents FROM {{clean}}),
routes AS (
    SELECT
        pulocationid, dolocationid,
        list(fare_cents ORDER BY fare_cents)[ceil(0.25 * count(*))::INT] AS q1_cents,
        list(fare_cents ORDER BY fare_cents)[ceil(0.75 * count(*))::INT] AS q3_cents,
        greatest(q3_cents - q1_cents, 100) AS spread
    FROM trips
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 5
)
SELECT
    vendorid, tpep_pickup_datetime, pulocationid, dolocationid, fare_cents, q1_cents, q3_cents,
    if(fare_cents > q3_cents, 'high', 'low') AS direction
FROM trips JOIN routes USING (pulocationid, dolocationid)
WHERE fare_cents NOT BETWEEN q1_cents - 3 * spread AND q3_cents + 3 * spread
