"""Graph algorithms with zones as nodes and trips as edges.

Trips are first aggregated to one row per zone pair. The algorithms then use iterative joins, regardless of graph size.
Each step is a single write to the shared checkpoint directory, which also collects the convergence metrics.
"""
