WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (source_file))) FROM {{meter}})
    ON COLUMNS(*) INTO NAME column_name VALUE non_null
),
described AS (
    SELECT
        row_number() OVER ()::INT AS place, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END
            AS data_type
    FROM (DESCRIBE meter_trips)
)
SELECT described.*, non_null, (SELECT count(*) FROM meter_trips) AS total_rows
FROM described JOIN filled USING (column_name)
