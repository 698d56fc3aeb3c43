SELECT pulocationid, dolocationid, count(*) AS est_trips, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM {{clean}}
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY 1000 * est_trips >= total_trips
