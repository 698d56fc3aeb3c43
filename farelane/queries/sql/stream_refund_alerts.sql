WITH payments AS (
    SELECT *, round(abs(total_amount)::DECIMAL(24, 6), 2) AS amount
    FROM {{messages}}
    WHERE trip_id <> '' AND json_type(doc, 'trip_id') = 'VARCHAR'
)
SELECT
    refund.msg_partition, refund.msg_offset, refund.trip_id, -refund.total_amount AS refund_amount,
    count(charge.msg_offset) AS candidates,
    max(charge.msg_timestamp) AS charged_at
FROM payments AS refund
LEFT JOIN payments AS charge
    ON charge.total_amount > 0 AND charge.trip_id = refund.trip_id AND charge.amount = refund.amount
    AND charge.msg_timestamp BETWEEN refund.msg_timestamp - INTERVAL 2 HOUR AND refund.msg_timestamp
WHERE refund.total_amount < 0
GROUP BY ALL
