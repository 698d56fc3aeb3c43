"""Structured Streaming jobs. Each function builds a job; call ``StreamJob.run`` or ``start`` to execute it.

Trips arrive days late and some timestamps are off by years, so a watermark would drop valid rows, and without
one the state store grows unbounded. Jobs whose state scales with trip volume therefore keep it in their
time-partitioned output table, where a micro-batch touches only the dates it contains. The state store is used
only where state scales with the number of time windows.
"""
