"""Built-in queries over a directory of tables.

Every public function in the query modules takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
run a job write its tables to a scratch directory under ``spark.checkpoint.dir``; call the job in ``plans``
or ``streaming`` directly to persist them. ``sql`` contains equivalent DuckDB SQL for most of the queries.
"""
