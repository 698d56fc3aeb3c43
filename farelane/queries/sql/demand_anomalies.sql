WITH counts AS (
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS trips
    FROM {{clean}}
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
),
dates AS (SELECT DISTINCT hour_start::DATE AS day FROM counts),
judged AS (
    SELECT day FROM dates AS today
    WHERE (SELECT count(*) FROM dates WHERE today.day - dates.day IN (7, 14, 21, 28)) = 4
),
usual AS (
    SELECT pulocationid, hour_start + to_days(days_later) AS hour_start, sum(trips) / 4 AS expected
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS days_later FROM counts)
    GROUP BY ALL
),
compared AS (
    SELECT pulocationid, hour_start, coalesce(trips, 0) AS trips, coalesce(expected, 0) AS expected
    FROM counts FULL JOIN usual USING (pulocationid, hour_start)
)
SELECT
    *,
    (trips - expected) / sqrt(expected + 1) AS score,
    CASE WHEN score > 3 THEN 'spike' WHEN score < -3 THEN 'drop' ELSE 'normal' END AS verdict
FROM compared
WHERE hour_start::DATE IN (FROM judged)
