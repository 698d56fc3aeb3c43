WITH missing AS (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(trip_id|.*_datetime|.*itude|fare_amount|total_amount)$')) AS "\1"
        FROM geo_trips
    ) ON COLUMNS(*) INTO NAME check_name VALUE invalid_count
),
counts AS (
    SELECT 'completeness' AS category, check_name, (SELECT count(*) FROM geo_trips) AS total_records, invalid_count
    FROM missing
    UNION ALL
    SELECT if(check_name = 'Total Amount Calculation', 'consistency', 'validity'), * FROM {{rule_counts}}
),
scored AS (
    SELECT
        *,
        total_records - invalid_count AS valid_count,
        if(total_records = 0, 0, 100 * valid_count / total_records) AS exact_pct,
        if(total_records = 0, 0, (20000 * valid_count + total_records) // (2 * total_records)) AS hundredths,
        sum(hundredths) OVER () AS all_hundredths
    FROM counts
)
SELECT
    category, check_name, total_records, invalid_count, valid_count,
    hundredths / 100 AS pct,
    CASE WHEN exact_pct >= 98 THEN 'pass' WHEN exact_pct >= 95 THEN 'warn' ELSE 'fail' END AS status,
    ((2 * all_hundredths + 15) // 30) / 100 AS overall_score,
    CASE WHEN all_hundredths >= 15 * 9800 THEN 'EXCELLENT' WHEN all_hundredths >= 15 * 9500 THEN 'GOOD' ELSE 'POOR' END
        AS grade
FROM scored
