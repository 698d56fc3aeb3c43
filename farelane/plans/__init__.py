"""Scheduled batch jobs. Each takes paths and a run timestamp (``clock``), and returns a ``RunReport``.

Jobs are idempotent and can be rerun with the same arguments after an interruption at any point: readers keep
seeing the last complete table, and no row is written twice.
"""
