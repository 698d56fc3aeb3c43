"""Initial ranks for prefix doubling: each position's rank is the lowest address with the same short prefix.

Equal prefixes have equal anchors, so only spans that share an anchor need to be compared. Identical spans are
deduplicated into one *variant*, which is ranked once.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lit,
    sequence,
    struct,
)

from farelane.llm import spans
from farelane.llm.anchors import BYTES, explode_anchor_spans
from farelane.llm.tasks import Batches
from farelane.workspace import Materializer, steps

# Anchors with more variants than this are too large for one task and are ranked with joins instead.
MAX_VARIANTS_IN_TASK = 10_000

_VARIANT_KEY = ["anchor", "digest"]
_PIECE_COLUMNS = [*_VARIANT_KEY, "first", "past", "rank_base"]


def seed_ranks(passages: DataFrame, length: int, store: Materializer) -> DataFrame:
    """Rank ``length``-byte prefixes, returning runs of ``passage``, ``copies``, ``start``, ``end`` and ``base``."""
    spark = passages.sparkSession
    with steps(spark, "seed-ranks") as store_temp:
        anchor_spans = store_temp(
            explode_anchor_spans(passages, BYTES, length, reach=(7 * length + 9) // 10)
        )
        with steps(spark, "variants") as store_variants:
            segments = store_temp(
                _rank_variants(anchor_spans, passages, length, store_variants)
            )
        runs = anchor_spans.join(segments, _VARIANT_KEY).selectExpr(
            "passage",
            "copies",
            "int(start + first) AS start",
            "int(start + past) AS end",
            "rank_base - start AS base",
        )
        runs = runs.repartition("passage").sortWithinPartitions(
            col("passage") + col("start")
        )
        return store(runs.mapInArrow(_merge_adjacent_runs, runs.schema))


def _rank_variants(
    anchor_spans: DataFrame, passages: DataFrame, length: int, store: Materializer
) -> DataFrame:
    """Split variants into segments in which prefix ``i``, for ``first <= i < past``, has rank ``rank_base + i``."""
    variants = store(
        anchor_spans.groupBy(*_VARIANT_KEY).agg(
            F.min("passage").alias("passage"),
            F.min(col("passage") + col("start")).alias("address"),
            F.min(col("end") - col("start")).alias("size"),
        )
    )
    variants = store(
        variants.join(
            store(variants.groupBy("anchor").count().where("count > 1")),
            "anchor",
            "left",
        )
    )
    singleton_ranks = variants.where(isnull("count")).select(
        *_VARIANT_KEY, lit(0), "size", "address"
    )

    to_compare = variants.where("count > 1").groupBy("passage")
    to_compare = to_compare.agg(
        collect_list(struct(*_VARIANT_KEY, "address", "size", "count")).alias(
            "variants"
        )
    )
    offset = (col("address") - col("passage")).cast("int")
    variant_texts = store(
        passages.join(to_compare, "passage")
        .select("passage", "text", inline("variants"))
        .withColumn(
            "text",
            spans.cut_bytes(col("text"), offset, offset + col("size") + length - 1),
        )
    )
    fits_task = col("count") <= MAX_VARIANTS_IN_TASK
    task_ranks = _compare_in_tasks(variant_texts.where(fits_task), length)
    return task_ranks.union(singleton_ranks).union(
        _compare_with_joins(variant_texts.where(~fits_task), length, store)
    )


def _compare_in_tasks(variants: DataFrame, length: int) -> DataFrame:
    """Scan each anchor's variants in address order, ranking each prefix by its first occurrence."""

    def rank_partition(batches: Batches) -> Batches:
        current_anchor, first_seen = None, {}
        for batch in batches:
            segments = []
            for anchor, digest, address, text in zip(*batch.to_pydict().values()):
                if anchor != current_anchor:
                    current_anchor, first_seen = anchor, {}
                starts, first = range(len(text) - length + 1), 0
                bases = [
                    first_seen.setdefault(text[i : i + length], address + i) - i
                    for i in starts
                ]
                for base, run in groupby(bases):
                    segments.append(
                        (anchor, digest, first, first := first + len(list(run)), base)
                    )
            yield pa.record_batch(
                list(np.array(segments, np.int64).reshape(-1, len(_PIECE_COLUMNS)).T),
                _PIECE_COLUMNS,
            )

    sorted_variants = variants.repartition("anchor").sortWithinPartitions(
        "anchor", "address"
    )
    sorted_variants = sorted_variants.select(*_VARIANT_KEY, "address", "text")
    return sorted_variants.mapInArrow(
        rank_partition, ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
    )


def _compare_with_joins(
    variants: DataFrame, length: int, store: Materializer
) -> DataFrame:
    """Rank with one row per prefix, for skewed anchors such as those at the edge of a widely quoted passage."""
    first = col("first")
    prefixes = variants.withColumn("first", explode(sequence(lit(0), col("size") - 1)))
    prefixes = prefixes.withColumn(
        "text", spans.cut_bytes(col("text"), first, first + length)
    )
    ranks = store(
        prefixes.groupBy("text").agg(F.min(col("address") + first).alias("rank"))
    )
    return prefixes.join(ranks, "text").select(
        *_VARIANT_KEY, first, first + 1, col("rank") - first
    )


def _merge_adjacent_runs(batches: Batches) -> Batches:
    """Merge contiguous runs with the same passage and base within each sorted batch."""
    for batch in batches:
        passage, start, end, base = (
            batch.column(name).to_numpy()
            for name in ("passage", "start", "end", "base")
        )
        breaks = np.flatnonzero(
            (passage[1:] != passage[:-1])
            | (base[1:] != base[:-1])
            | (start[1:] != end[:-1])
        )
        merged = batch.take(np.append(0, breaks + 1))
        yield merged.set_column(
            batch.schema.get_field_index("end"),
            "end",
            pa.array(end[np.append(breaks, -1)]),
        )
