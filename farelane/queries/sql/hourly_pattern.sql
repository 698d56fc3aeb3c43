SELECT hour, trips, revenue, avg_fare FROM {{displayed_figures}} WHERE hour IS NOT NULL
