WITH days AS (
    SELECT pulocationid, tpep_pickup_datetime::DATE AS trip_date, count(*) AS trips, sum(total_amount) AS revenue
    FROM {{clean}}
    GROUP BY ALL
)
SELECT
    today.*,
    sum(past.revenue) FILTER (today.trip_date - past.trip_date < 7) / 7 AS revenue_7d_avg,
    sum(past.revenue) FILTER (past.trip_date >= date_trunc('month', today.trip_date)) AS month_to_date,
    coalesce(sum(past.revenue) FILTER (today.trip_date - past.trip_date = 7), 0) AS week_before,
    today.revenue / nullif(week_before, 0) AS week_ratio
FROM days AS today JOIN days AS past ON past.pulocationid = today.pulocationid AND past.trip_date <= today.trip_date
GROUP BY 1, 2, 3, 4
