SELECT try_cast(pickup_datetime_text[12:13] AS INT) AS hour, count(*) AS trips, count(*) // 100 AS bar
FROM {{judged_messages}}
WHERE bad_field IS NULL AND regexp_full_match(pickup_datetime_text[12:13], '[0-9]{2}')
GROUP BY ALL
