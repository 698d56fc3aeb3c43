SELECT
    date_trunc('hour', msg_timestamp) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (NOT is_object) AS unreadable,
    count(*) FILTER (is_object AND coalesce(trip_id, '') = '') AS null_ids,
    count(*) FILTER (is_object AND total_amount IS NULL) AS null_totals,
    count(*) FILTER (fare_amount < 0) AS negative_fares,
    100 * (messages - unreadable - null_ids - null_totals - negative_fares) / messages AS score,
    score < 95 AS alert
FROM {{messages}}
GROUP BY hour_start
