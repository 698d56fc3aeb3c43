WITH files AS (
    SELECT
        source_path,
        count(*) AS row_count,
        count(*) FILTER (coalesce(trip_id, '') = '') AS null_ids,
        count(*) FILTER (total_amount IS NULL) AS null_totals,
        count(*) FILTER (fare_amount < 0) AS negative_fares,
        100 * (row_count - null_ids - null_totals - negative_fares) / row_count AS score,
        score >= 95 AS accepted
    FROM {{delivered}}
    GROUP BY source_path
)
SELECT
    *,
    ((SELECT count(*) FROM stored_trips) + sum(if(accepted, row_count, 0)) OVER (ORDER BY source_path))::BIGINT
        AS warehouse_rows
FROM files
