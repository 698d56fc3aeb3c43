-- The six rules with the number of coordinate-rich trips that fail each.
SELECT check_name, (SELECT count(*) FROM geo_trips) AS total_records, count(*) FILTER (failed) AS invalid_count
FROM unnest([
    'Fare Amount Range', 'Trip Distance Range', 'Passenger Count Range', 'Datetime Logic', 'GPS Coordinates',
    'Total Amount Calculation'
]) AS rules (check_name)
LEFT JOIN (SELECT unnest(results, recursive := true) FROM {{rule_results}}) USING (check_name)
GROUP BY check_name
