SELECT
    vendorid, tpep_pickup_datetime, pulocationid, dolocationid, total_amount,
    pickup.zone_name AS pickup_zone_name, pickup.borough AS pickup_borough,
    dropoff.zone_name AS dropoff_zone_name, dropoff.borough AS dropoff_borough,
    coalesce(name, 'Type ' || nullif(payment_type, 5), 'Unknown') AS payment_method
FROM {{clean}}
LEFT JOIN zones AS pickup ON pulocationid = pickup.zone_id
LEFT JOIN zones AS dropoff ON dolocationid = dropoff.zone_id
LEFT JOIN {{payment_names}} ON payment_type = code
