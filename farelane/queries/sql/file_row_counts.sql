SELECT source_file, grouping(source_file) = 1 AS is_total, count(*) AS row_count
FROM (SELECT source_file FROM meter_trips UNION ALL SELECT source_file FROM archive_trips)
GROUP BY ROLLUP (source_file)
