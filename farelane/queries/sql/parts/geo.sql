-- The coordinate-rich trips with NaN as null, and their times parsed where they are ISO.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '_amount|_surcharge|itude|extra|mta_tax|trip_distance')),
    [x FOR x IN [COLUMNS('^(.*_amount|.*_surcharge|.*itude|extra|mta_tax|trip_distance)$')] IF NOT isnan(x)][1] AS "\1",
    try_cast(
        regexp_extract(COLUMNS('^(.*)_datetime$'), '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
        AS TIMESTAMP
    ) AS "\1_time"
FROM geo_trips
