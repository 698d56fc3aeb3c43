SELECT *, least(charges, refunds) AS matched, refunds - matched AS unmatched_refunds
FROM (
    SELECT
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
        round(100 * abs(total_amount)::DECIMAL(24, 6))::BIGINT AS amount_cents,
        count(*) FILTER (total_amount > 0) AS charges,
        count(*) FILTER (total_amount < 0) AS refunds
    FROM {{meter}}
    GROUP BY ALL
)
WHERE refunds > 0
