"""Helpers for running NumPy code in Spark tasks and aggregating counts with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, pmod, xxhash64

from farelane.functions.columns import map_literal_values
from farelane.llm.tokens import Texts, chunks
from farelane.workspace import with_shuffle_cleanup

Batches = Iterator[pa.RecordBatch]

_SLICE_LENGTH = 1 << 16
_MAX_PENDING_KEYS = 1 << 20
_TIE_BREAK_BUCKETS = 1024


def apply_text_udf(
    schema: str, compute: Callable[[Texts], Mapping[str, np.ndarray]]
) -> Column:
    """Apply ``compute`` to ``text`` as a struct UDF. It must return one value per text for each ``schema`` field."""

    @arrow_udf(schema)
    def text_udf(column: pa.Array) -> pa.Array:
        results = (
            compute(texts) for _, texts in chunks([pa.record_batch({"text": column})])
        )
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    return text_udf.asNondeterministic()("text")


def sum_over_partitions(
    df: DataFrame, update: Callable[[Batches, np.ndarray], None], size: int, dtype
) -> np.ndarray:
    """Sum per-partition arrays element-wise. Each is zero-initialized and filled by ``update(batches, array)``.

    The arrays are reduced slice by slice on the executors, so the driver collects one array for any partition count.
    """

    def compress_slice(first: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "first": [first],
                "values": [pa.compress(values.tobytes(), "zstd", asbytes=True)],
            }
        )

    def decompress_slice(first: int, values: bytes) -> np.ndarray:
        num_bytes = min(_SLICE_LENGTH, size - first) * np.dtype(dtype).itemsize
        return np.frombuffer(pa.decompress(values, num_bytes, "zstd"), dtype)

    def aggregate_partition(batches: Batches) -> Batches:
        partial_sums = np.zeros(size, dtype)
        update(batches, partial_sums)
        for first in range(0, size, _SLICE_LENGTH):
            if (values := partial_sums[first : first + _SLICE_LENGTH]).any():
                yield compress_slice(first, values)

    def merge_slices(batches: Batches) -> Batches:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                slices[row["first"]] = slices.get(row["first"], 0) + decompress_slice(
                    **row
                )
        yield from (compress_slice(first, values) for first, values in slices.items())

    schema = "first long, values binary"
    total = np.zeros(size, dtype)
    sums_df = (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("first")
        .mapInArrow(merge_slices, schema)
    )
    for first, values in with_shuffle_cleanup(sums_df).collect():
        total[first : first + _SLICE_LENGTH] = decompress_slice(first, values)
    return total


def count_keys(
    df: DataFrame, extract_keys: Callable[[Batches], Iterable[np.ndarray]]
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` from ``extract_keys``, pre-aggregating within each task."""

    def merge_counts(
        partial_counts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partial_counts))
        keys, inverse = np.unique(keys, return_inverse=True)
        return keys, np.bincount(inverse, counts).astype(np.int64)

    def count_partition(batches: Batches) -> Batches:
        partial_counts = []
        for keys in extract_keys(batches):
            partial_counts.append(np.unique(keys.view(np.int64), return_counts=True))
            if sum(len(keys) for keys, _ in partial_counts) > _MAX_PENDING_KEYS:
                partial_counts = [merge_counts(partial_counts)]
                if len(partial_counts[0][0]) > _MAX_PENDING_KEYS // 2:
                    yield pa.record_batch(list(partial_counts.pop()), ["key", "count"])
        if partial_counts:
            yield pa.record_batch(list(merge_counts(partial_counts)), ["key", "count"])

    return (
        df.mapInArrow(count_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def most_frequent(counts_df: DataFrame, limit: int, by: str | None = None) -> DataFrame:
    """Return up to ``limit`` rows with the highest counts from a materialized ``key`` and ``count`` table.

    If ``by`` names a low-cardinality column, the limit applies per group. The threshold is computed from a histogram
    of the counts to avoid sorting the keys. Ties are broken by key hash.
    """
    sort_key = col("count") * _TIE_BREAK_BUCKETS + pmod(
        xxhash64("key"), _TIE_BREAK_BUCKETS
    )
    group = col(by) if by else lit("all")
    histogram_df = counts_df.groupBy(
        group.alias("group"), sort_key.alias("strength")
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group").orderBy(desc("strength"))
    )
    within_limit_df = histogram_df.withColumn("keys", cumulative_count).where(
        col("keys") <= limit
    )
    thresholds = dict(within_limit_df.groupBy("group").agg(F.min("strength")).collect())
    return (
        counts_df.where(sort_key >= map_literal_values(group, thresholds))
        if thresholds
        else counts_df.limit(0)
    )
