SELECT
    row_number() OVER (ORDER BY revenue DESC, figures.borough NULLS LAST)::INT AS place,
    coalesce(borough, 'Unknown') AS borough, trips, revenue, avg_distance
FROM {{displayed_figures}} AS figures
WHERE section = 'borough'
