"""Batch and streaming analytics for taxi trips on Apache Spark.

``functions`` builds column expressions; ``operators``, ``graphs`` and ``models`` provide DataFrame
transformations; ``sources`` handles I/O; ``plans`` and ``streaming`` define the schedulable jobs;
and ``queries`` runs all of them against a directory of tables.
"""

__version__ = "0.2.0"
