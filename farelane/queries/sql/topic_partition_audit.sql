SELECT
    msg_partition,
    count(*) AS messages,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (msg_offset > previous_offset + 1) AS offset_gaps,
    count(*) FILTER (msg_timestamp < latest_so_far) AS out_of_order,
    count(*) - count(msg_key) AS unkeyed,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM (
    SELECT *, lag(msg_offset) OVER log AS previous_offset, max(msg_timestamp) OVER log AS latest_so_far
    FROM trip_messages
    WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
GROUP BY msg_partition
