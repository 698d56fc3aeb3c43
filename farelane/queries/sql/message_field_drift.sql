WITH objects AS (SELECT msg_partition, msg_offset, msg_timestamp, doc FROM {{message_texts}} WHERE is_object),
fields AS (
    SELECT msg_timestamp, field.key AS field_name, field.type
    FROM objects, json_each(doc) AS field
    QUALIFY field.id = max(field.id) OVER (PARTITION BY msg_partition, msg_offset, field.key)
)
SELECT
    field_name,
    CASE
        WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(type)
    END AS json_type,
    count(*) AS messages,
    100 * count(*) / (SELECT count(*) FROM objects) AS share_pct,
    min(msg_timestamp) AS first_seen,
    max(msg_timestamp) AS last_seen
FROM fields
GROUP BY 1, 2
