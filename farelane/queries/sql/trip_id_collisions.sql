SELECT
    trip_id,
    count(*) AS row_count,
    count(DISTINCT trip) AS distinct_rows,
    count(DISTINCT (tpep_dropoff_datetime, dolocationid)) AS distinct_trips
FROM (SELECT * EXCLUDE (source_file) FROM {{identified}}) AS trip
GROUP BY trip_id
HAVING count(*) > 1
