SELECT time, trips, revenue FROM {{displayed_figures}} WHERE time IS NOT NULL
