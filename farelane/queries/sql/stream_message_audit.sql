SELECT msg_topic, msg_partition, msg_offset, msg_key, left(msg_value, 200) AS value_preview, msg_timestamp
FROM trip_messages
