SELECT
    msg_partition, msg_offset, msg_key, msg_value,
    CASE
        WHEN msg_value IS NULL OR regexp_full_match(msg_value, '\s*') THEN 'empty'
        WHEN NOT json_valid(msg_value) THEN 'malformed'
        WHEN NOT is_object THEN 'not_object'
        ELSE 'bad_number'
    END AS reason,
    bad_field
FROM {{judged_messages}}
WHERE NOT is_object OR bad_field IS NOT NULL
