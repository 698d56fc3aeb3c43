-- The monthly files' rows that can be given a trip id, with that id.
SELECT *, vendorid || '_' || (epoch_us(tpep_pickup_datetime) / 1e6)::VARCHAR || '_' || pulocationid AS trip_id
FROM {{meter}}
WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
