FROM {{meter}}
ORDER BY source_file, tpep_pickup_datetime, COLUMNS(*)
LIMIT 10000
