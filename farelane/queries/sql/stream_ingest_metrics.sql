SELECT
    date_trunc('minute', msg_timestamp) AS minute_start,
    count(*) FILTER (is_object AND bad_field IS NULL) AS accepted,
    count(*) - accepted AS failed,
    accepted / 60 AS messages_per_second
FROM {{judged_messages}}
GROUP BY minute_start
