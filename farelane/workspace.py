"""Helpers for materializing and caching intermediate results that tolerate executor loss."""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from farelane.schemas import Schema, to_ddl
from farelane.session import is_single_machine, with_settings
from farelane.sources.storage import StoragePath

Materializer = Callable[[DataFrame], DataFrame]

BROADCAST_BYTES_SETTING = "spark.farelane.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 8 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_machine(sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelane-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    return str(StoragePath(spark, get_checkpoint_dir(spark)).temporary_child(purpose))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back.

    This truncates the lineage and gives Spark accurate size statistics: a later join broadcasts the result only
    if it is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides, where
    adaptive query execution handles skewed keys.
    """
    return _read_materialized(
        rows.sparkSession, rows, create_scratch_dir(rows.sparkSession, purpose)
    )


@contextmanager
def steps(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for multi-step jobs. Its files are deleted when the context exits."""
    step_ids = itertools.count()
    with StoragePath(spark, get_checkpoint_dir(spark)).passing_child(
        purpose
    ) as scratch_dir:
        yield lambda rows: _read_materialized(
            spark,
            with_shuffle_cleanup(rows),
            str(scratch_dir / f"step-{next(step_ids)}"),
        )


def materialize_with_metrics(
    materializer: Materializer, rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, tuple]:
    """Materialize ``rows``, which must be non-empty, and compute ``aggregates`` in the same pass."""
    observation = Observation()
    materialized_df = materializer(
        rows.observe(
            observation,
            *(metric.alias(f"figure_{i}") for i, metric in enumerate(aggregates)),
        )
    )
    return materialized_df, tuple(
        observation.get[f"figure_{i}"] for i in range(len(aggregates))
    )


def with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Configure ``rows`` for a single action whose shuffle files are deleted on completion, without waiting for GC."""
    return with_settings(
        rows, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _read_materialized(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's files fit in ``spark.farelane.maxBroadcastBytes`` (default 8 MiB)."""
    max_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the size limit. Otherwise a shuffle join gives the same result."""
    return broadcast(df) if fits_broadcast(df) else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, schema: Schema, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers and gives Spark its size statistics."""
    rows = list(rows)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
