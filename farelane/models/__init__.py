"""Models trained on trip data.

Trips are pre-aggregated into sufficient statistics or weighted groups, so training scans them only once or twice
regardless of the number of solver iterations.
"""
