SELECT
    try_cast(regexp_extract(pickup_datetime, '^\d{4}-\d\d-\d\d') AS DATE) AS trip_date, vendor_id, check_name,
    count(*) AS total_records,
    count(*) FILTER (failed) AS invalid_count,
    100 * (total_records - invalid_count) / total_records AS validity_pct,
    if(validity_pct >= 95, 'warn', 'fail') AS status
FROM (SELECT pickup_datetime, vendor_id, unnest(results, recursive := true) FROM {{rule_results}})
GROUP BY trip_date, vendor_id, check_name
HAVING validity_pct < 98
