"""Size-balanced sharding by histogram sort: compute the splitters first, then shuffle each row once."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from farelane.llm.documents import text, unique_column_name
from farelane.workspace import steps

# The sort key is 40 bits of the text hash followed by 22 bits of the id hash.
_KEY_BITS, _ID_BITS = 62, 22
# Each pass probes every interval that still holds too many bytes at 2 ** _PROBE_BITS evenly spaced keys.
_PROBE_BITS = 6


def assign_shards(
    docs: DataFrame, shards: int = 8, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Shuffle the documents deterministically and split them into ``shards`` of nearly equal byte size.

    Adds ``size`` (UTF-8 bytes plus one, so 1 for null text), a zero-based ``shard``, and ``slot``, the zero-based row
    number within the shard. Each boundary is within ``tolerance`` times the shard size of its ideal position, or
    within half the size of the largest row. Identical texts are adjacent, and are split across shards only if that
    bound requires it. Rows with the same id and text share a shard and get consecutive slots. Small inputs may leave
    shards empty.

    Each shard is subdivided into key ranges sorted by separate tasks, so a shard does not have to fit in one task.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("shards must be positive and tolerance must not be negative")
    spark = docs.sparkSession
    size = octet_length(text()).cast("long") + 1
    text_hash = shiftrightunsigned(
        xxhash64(lit(seed), text()), 64 - _KEY_BITS + _ID_BITS
    )
    key = shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64("doc_id"), 64 - _ID_BITS
    )
    ranges_per_shard = -(
        -4 * int(spark.conf.get("spark.sql.shuffle.partitions")) // shards
    )

    with steps(spark, "sharding") as store:
        key_sizes = store(docs.select(key.alias("key"), size.alias("size")))
        splitters, row_offsets = find_splitters(
            key_sizes, shards, ranges_per_shard, tolerance
        )

    key_col = unique_column_name(docs, "sort_key")
    range_col = unique_column_name(docs, "key_range")
    range_id = col(range_col)
    slot_offsets = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    row_number = F.row_number().over(
        Window.partitionBy(range_id).orderBy(key_col, "doc_id", "text")
    )
    output_columns = {
        "size": size,
        "shard": floor(range_id / ranges_per_shard).cast("int"),
        "slot": get(_long_array(slot_offsets), range_id) + row_number - 1,
    }
    keyed_docs = docs.withColumn(key_col, key).withColumn(
        range_col, range_index(col(key_col), splitters)
    )
    return keyed_docs.withColumns(output_columns).drop(key_col, range_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def find_splitters(
    key_sizes: DataFrame, shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[int], list[int]]:
    """Return each range's first key and the number of rows before it, given a DataFrame of ``key`` and ``size``.

    Each pass computes the exact cumulative bytes below a set of probe keys. When no probe is close enough to a target
    boundary, only the interval between the two surrounding probes is refined. Only aggregates reach the driver.
    """
    num_ranges = shards * ranges_per_shard
    cumulative, max_row_size = {0: (0, 0)}, 0
    bin_bits, parent_bits, parents = (
        _KEY_BITS - num_ranges.bit_length() - _PROBE_BITS,
        _KEY_BITS,
        {0},
    )
    while parents:
        active_rows = key_sizes.where(shiftright("key", parent_bits).isin(parents))
        histogram = active_rows.groupBy(shiftright("key", bin_bits)).agg(
            F.sum("size"), count("*"), F.max("size")
        )
        running_totals = {
            parent: cumulative[parent << parent_bits] for parent in parents
        }
        for bin_id, size, row_count, bin_max_size in sorted(histogram.collect()):
            parent, max_row_size = bin_id >> (parent_bits - bin_bits), max(
                max_row_size, bin_max_size
            )
            size_before, rows_before = cumulative[bin_id << bin_bits] = running_totals[
                parent
            ]
            running_totals[parent] = cumulative[(bin_id + 1) << bin_bits] = (
                size_before + size,
                rows_before + row_count,
            )

        probes = sorted(cumulative)
        sizes = [cumulative[probe][0] for probe in probes]
        splitters, parents = [0], set()
        for i in range(1, num_ranges):
            target = sizes[-1] * i / num_ranges
            # Boundaries within a shard only balance tasks, so they can be approximate.
            max_error = (
                sizes[-1] / num_ranges / 4
                if i % ranges_per_shard
                else sizes[-1] / shards * tolerance
            )
            lower = bisect_right(sizes, target) - 1
            upper = bisect_left(sizes, target)
            nearest = lower if target - sizes[lower] <= sizes[upper] - target else upper
            splitters.append(probes[nearest])
            if (
                abs(sizes[nearest] - target) > max(max_error, max_row_size / 2)
                and bin_bits
            ):
                parents.add(probes[lower] >> bin_bits)
        bin_bits, parent_bits = max(bin_bits - _PROBE_BITS, 0), bin_bits
    return splitters, [cumulative[splitter][1] for splitter in splitters]


def range_index(key: Column, splitters: Sequence[int]) -> Column:
    """Binary-search the ascending splitters for the index of the last one ``<= key``, or 0 if there is none."""
    bounds = _long_array(splitters)
    strides = lit([1 << bit for bit in reversed(range(len(splitters).bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda i, step: when(get(bounds, i + step) <= key, i + step).otherwise(i),
    )


def _long_array(values: Sequence[int]) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
