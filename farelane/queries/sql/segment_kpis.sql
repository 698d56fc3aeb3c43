SELECT
    count(*) AS total_trips,
    count(*) FILTER (pulocationid IN (132, 138)) AS airport_trips,
    count(*) FILTER (payment_type = 1) AS card_trips,
    100 * airport_trips / nullif(total_trips, 0) AS airport_share_pct,
    avg(tip_amount) FILTER (payment_type = 1) AS avg_card_tip
FROM {{clean}}
