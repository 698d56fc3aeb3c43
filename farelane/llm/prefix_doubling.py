"""Rank every position in a table of byte strings by its prefix, using distributed prefix doubling.

Two positions have the same rank if and only if their prefixes of the current length are equal. Each iteration pairs a
position's rank with the rank at a fixed offset ahead, then sorts and reranks the pairs, doubling the prefix length.
Positions with a unique pair are pruned.

One row per byte would be far larger than the text. Within a duplicated passage, position and rank both increase by
one, so ranks are run-length encoded as *runs*: position ``i`` in ``[start, end)`` of ``passage`` has rank ``base + i``.
Reranking preserves runs, and one row covers hundreds of positions. ``copies`` is the passage's occurrence count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
)

from farelane.llm.seed_ranks import seed_ranks
from farelane.workspace import Materializer

# Pairs are sorted and reranked in blocks of 2 ** _BLOCK_BITS consecutive ranks.
_BLOCK_BITS = 10
_RUN_COLUMNS = ("passage", "copies", "start", "end")


def find_repeated_prefixes(
    passages: DataFrame, length: int, seed_length: int, store: Materializer
) -> DataFrame:
    """Return the spans (``passage``, ``start``, ``end``) of positions whose next ``length`` bytes occur elsewhere too.

    ``passages`` is a materialized table of ``passage``, ``copies`` and a binary ``text``. ``passage`` is the global
    offset of its first byte, assigned so that passages do not overlap. Doubling starts at ``seed_length`` or below.
    """
    lengths = [length]
    while lengths[0] > seed_length:
        lengths.insert(0, (lengths[0] + 1) // 2)
    runs = seed_ranks(passages, lengths[0], store)
    pairs = _split_runs_by_block(runs).withColumn("gap", lit(0))
    for current_length, next_length in zip(lengths, lengths[1:]):
        pairs = store(
            _split_runs_by_block(_rank_pairs(runs, offset=next_length - current_length))
        )
        if next_length < length:
            runs = store(_rerank_pairs(pairs, store))
    return _filter_duplicate_pairs(pairs, store)


def _rank_pairs(runs: DataFrame, offset: int) -> DataFrame:
    """Return runs of positions ``i`` where both ``i`` and ``i + offset`` are ranked; ``gap`` is the rank increase.

    Each run is emitted twice, unshifted and shifted back by ``offset``, and a sweep line pairs the overlapping runs.
    """
    shifted_runs = runs.withColumn("moved", explode(lit([0, offset]))).withColumn(
        "start", expr("start - moved")
    )
    run = struct(expr("end - moved").alias("end"), expr("base + moved").alias("base"))
    sweep_window = (
        Window.partitionBy("passage")
        .orderBy("start", "moved")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_run_cols = {
        name: last(when(col("moved") == shift, run), ignorenulls=True).over(
            sweep_window
        )
        for name, shift in (("here", 0), ("ahead", offset))
    }
    return (
        shifted_runs.withColumns(latest_run_cols)
        .where("start < here.end and start < ahead.end")
        .withColumn("end", least("here.end", "ahead.end"))
        .select(*_RUN_COLUMNS, "here.base", expr("ahead.base - here.base").alias("gap"))
    )


def _split_runs_by_block(runs: DataFrame) -> DataFrame:
    """Split runs where their ranks cross a ``block`` boundary."""
    first_block, last_block = (
        shiftright(expr(rank), _BLOCK_BITS)
        for rank in ("base + start", "base + end - 1")
    )
    block_start, block_end = (
        shiftleft(col("block") + delta, _BLOCK_BITS) - col("base") for delta in (0, 1)
    )
    bounds = {
        "start": greatest("start", block_start).cast("int"),
        "end": least("end", block_end).cast("int"),
    }
    return runs.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).withColumns(bounds)


def _rerank_pairs(pairs: DataFrame, store: Materializer) -> DataFrame:
    """Sort the rank pairs and assign new ranks, dropping (block, gap) groups that occur only once.

    A pair is identified by its first rank's block, its offset in that block and the gap to the second rank. Each
    (block, gap) becomes a new block with the offsets preserved.
    """
    duplicates = (
        pairs.groupBy("block", "gap")
        .agg(F.sum("copies").alias("runs"))
        .where("runs > 1")
    )
    block_ids = duplicates.sortWithinPartitions("block", "gap").withColumn(
        "new_block", monotonically_increasing_id()
    )
    new_base = col("base") + shiftleft(col("new_block") - col("block"), _BLOCK_BITS)
    return pairs.join(store(block_ids), ["block", "gap"]).select(
        *_RUN_COLUMNS, new_base.alias("base")
    )


def _filter_duplicate_pairs(pairs: DataFrame, store: Materializer) -> DataFrame:
    """Return the spans within each run whose rank pairs occur at two or more positions."""
    deltas = pairs.selectExpr(
        "block",
        "gap",
        "stack(2, base + start, copies, base + end, -copies) as (rank, change)",
    )
    rank_window = Window.partitionBy("block", "gap").orderBy("rank")
    duplicate_ranges = (
        deltas.groupBy("block", "gap", "rank")
        .agg(F.sum("change").alias("change"))
        .withColumn("holders", F.sum("change").over(rank_window))
        .where("(holders > 1) != (holders - change > 1)")
        .withColumn("until", lead("rank").over(rank_window))
        .where("holders > 1")
    )
    start = greatest("start", expr("rank - base"))
    end = least("end", expr("until - base"))
    overlaps = pairs.join(store(duplicate_ranges), ["block", "gap"]).where(start < end)
    return overlaps.select(
        "passage", start.cast("int").alias("start"), end.cast("int").alias("end")
    )
