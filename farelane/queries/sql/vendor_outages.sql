WITH trips AS (FROM {{stored}} WHERE pickup_datetime IS NOT NULL),
bad_days AS (
    SELECT
        vendor_id, pickup_datetime::DATE AS day, count(*) AS trips, count(*) - count(total_amount) AS missing,
        day - lag(day) OVER (PARTITION BY vendor_id ORDER BY day) > 1 AS follows_gap
    FROM trips
    GROUP BY vendor_id, day
    HAVING missing >= 3 AND 2 * missing >= count(*)
),
runs AS (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY vendor_id ORDER BY day) AS run FROM bad_days)
SELECT
    vendor_id, min(day) AS first_date, max(day) AS last_date, sum(trips)::BIGINT AS trips,
    sum(missing)::BIGINT AS missing_totals,
    sum(missing) * (SELECT avg(total_amount) FROM trips WHERE trips.vendor_id IS NOT DISTINCT FROM runs.vendor_id)
        AS est_lost_revenue
FROM runs
GROUP BY vendor_id, run
