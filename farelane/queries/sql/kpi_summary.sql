SELECT trips AS total_trips, revenue AS total_revenue, avg_distance, avg_fare, avg_tip
FROM {{displayed_figures}}
WHERE section = 'summary'
