SELECT
    trip_id, pickup_datetime, dropoff_datetime,
    [result.check_name FOR result IN results IF result.failed] AS broken_rules
FROM {{rule_results}}
WHERE len(broken_rules) > 0
