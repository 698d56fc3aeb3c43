SELECT DISTINCT msg_value, trip_id FROM {{message_texts}} WHERE is_object
