-- Each message with its fields both as text and typed; a field that does not fit its type is null.
SELECT
    *,
    try_cast(
        regexp_extract(COLUMNS('^(.*_id|passenger_count|payment_type)_text$'), '^(-?\d+)(\.0+)?$', 1) AS BIGINT
    ) AS "\1",
    try_cast(
        regexp_extract(COLUMNS('^(.*_amount|trip_distance)_text$'), '^-?\d+(\.\d+)?([eE][+-]?\d+)?$') AS DOUBLE
    ) AS "\1",
    try_cast(
        regexp_extract(COLUMNS('^(.*_datetime)_text$'), '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
        AS TIMESTAMP
    ) AS "\1"
FROM {{message_texts}}
