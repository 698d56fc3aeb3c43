SELECT
    section,
    CASE section
        WHEN 'summary' THEN 'all'
        WHEN 'hourly' THEN printf('%02d', hour)
        WHEN 'payment' THEN coalesce(payment_type::VARCHAR, 'Unknown')
        WHEN 'timeseries' THEN strftime(time, '%Y-%m-%dT%H:%M:%S')
    END AS item,
    trips, revenue,
    if(section IN ('summary', 'hourly'), avg_fare, NULL) AS avg_fare,
    if(section = 'summary', avg_distance, NULL) AS avg_distance,
    if(section = 'summary', avg_tip, NULL) AS avg_tip
FROM {{displayed_figures}}
WHERE item IS NOT NULL
