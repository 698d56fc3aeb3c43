SELECT *, CASE
    WHEN vendorid IS NULL THEN 'no_vendor'
    WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup_time'
    WHEN pulocationid IS NULL OR dolocationid IS NULL THEN 'no_zone'
    WHEN payment_type IS NULL THEN 'no_payment'
END AS reason
FROM meter_trips
WHERE reason IS NOT NULL
