"""Batch and streaming readers for Parquet files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, instr, struct, substr, when
from pyspark.sql.streaming import DataStreamReader

from farelane.schemas import DELIVERY_FILE_SCHEMA, RAW_TRIP_SCHEMA, Schema, to_ddl
from farelane.sources.storage import StoragePath

_RECURSIVE_PARQUET_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.parquet",
}
_MAX_BYTES_PER_TRIGGER = 4 << 30


def scan_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet file, directory or glob as one DataFrame. The schema is inferred if not provided."""
    return (spark.read.schema(to_ddl(schema)) if schema else spark.read).parquet(
        str(path)
    )


def scan_parquet_recursive(
    spark: SparkSession, directory: str, schema: Schema
) -> DataFrame:
    """Recursively read all ``.parquet`` files under a directory with the given schema.

    Column names are matched case-insensitively, and columns missing from a file are read as null.
    """
    return (
        spark.read.schema(to_ddl(schema))
        .options(**_RECURSIVE_PARQUET_OPTIONS)
        .parquet(str(directory))
    )


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: Schema,
    files_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the same files as ``scan_parquet_recursive``, but as a stream."""
    return read_file_stream(
        spark.readStream.format("parquet").schema(to_ddl(schema)),
        directory,
        files_per_batch,
        options,
    )


def read_file_stream(
    reader: DataStreamReader,
    directory: str,
    files_per_batch: int | None,
    options: Mapping[str, str] | None,
) -> DataFrame:
    """Stream each ``.parquet`` file under a directory once, regardless of age, in bounded micro-batches.

    Batch size is limited by ``files_per_batch`` if set, otherwise by the ``maxBytesPerTrigger`` option (default 4 GiB).
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BYTES_PER_TRIGGER}
    )
    # By default Spark skips files more than a week older than the newest one, which is common for copied archives.
    reader = reader.option("maxFileAge", "36500d").options(
        **_RECURSIVE_PARQUET_OPTIONS, **rate_limit
    )
    return reader.options(**(options or {})).load(str(directory))


def with_source_file(df: DataFrame) -> DataFrame:
    """Populate ``source_file`` with each row's input file name, preserving any existing value."""
    file_name = col("_metadata.file_name")
    has_source_file = "source_file" in df.columns
    return df.withColumn(
        "source_file",
        coalesce("source_file", file_name) if has_source_file else file_name,
    )


def read_raw_trips(
    spark: SparkSession, directory: str, *, with_files: bool = True
) -> DataFrame:
    """Read monthly files known to use the current data types, including ``source_file`` by default.

    Parquet footers are not inspected up front; ``monthly.read_monthly_files`` does that and also supports older files.
    Spark still produces file metadata if the column is dropped later, so pass ``with_files=False`` when it is unused.
    """
    trips = scan_parquet_recursive(spark, directory, RAW_TRIP_SCHEMA)
    return with_source_file(trips) if with_files else trips.drop("source_file")


def read_source_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read only each row's ``source_file``, regardless of the files' other columns and data types."""
    return with_source_file(
        scan_parquet_recursive(spark, directory, {"source_file": "string"})
    )


def read_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read delivered trip files. ``source_path`` defaults to the file's path relative to ``directory``."""
    root = StoragePath(spark, directory).uri_path() + "/"
    file_path = col("_metadata.file_path")
    relative_path = when(
        file_path.contains(root), substr(file_path, instr(file_path, root) + len(root))
    )
    trips = scan_parquet_recursive(spark, directory, DELIVERY_FILE_SCHEMA)
    return trips.withColumn(
        "source_path", coalesce("source_path", relative_path, "_metadata.file_name")
    )


def file_position() -> Column:
    """Return a row identifier for a file scan that distinguishes duplicates and is independent of input splits."""
    return struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def repartition_for_parallelism(
    df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across all cores before JSON processing, which costs far more than the shuffle.

    Input that already has enough partitions, as any large input does, is not shuffled. A stream's partition
    count cannot be inspected, so pass an equivalent batch scan as ``like``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(num_cores) if 2 * num_partitions < num_cores else df
