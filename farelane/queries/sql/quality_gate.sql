SELECT
    count(*) AS total_records,
    count(*) - count(trip_id) AS null_trip_ids,
    count(*) - count(total_amount) AS null_amounts,
    count(*) - count(pickup_datetime) AS null_datetimes,
    count(*) FILTER (fare_amount < 0) AS negative_fares,
    if(total_records = 0, 0, 100 * (total_records - null_trip_ids - null_amounts - negative_fares) / total_records)
        AS quality_score,
    quality_score >= 95 AS passed
FROM {{stored}}
