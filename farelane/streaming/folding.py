"""Incremental tables for long-running streams, with size-tiered compaction and cleanup of superseded segments."""

from __future__ import annotations

import math
import time
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.numbers import exact_sum
from farelane.schemas import conform_to_schema
from farelane.sources.table import PartitionSegment, Table

MergeFunction = Callable[[DataFrame], DataFrame]

# Segments below _TINY_BYTES are treated as equal in size; those from _FULL_BYTES up need no file compaction.
_TINY_BYTES, _FULL_BYTES = 1 << 16, 1 << 30


def sum_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def merge_sums(pieces: DataFrame) -> DataFrame:
        sum_fns = {
            name: exact_sum if dtype == "double" else F.sum
            for name, dtype in pieces.dtypes
        }
        return pieces.groupBy(*keys).agg(
            *(
                sum_fn(name).alias(name)
                for name, sum_fn in sum_fns.items()
                if name not in keys
            )
        )

    return merge_sums


def keep_all(pieces: DataFrame) -> DataFrame:
    """Rebalance rows into fewer files without aggregating. This is the merge function for append-only tables."""
    return pieces.hint("rebalance")


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A table that stores each micro-batch's rows or partial aggregates and merges them with ``fold``.

    ``fold`` must give the same result regardless of batch boundaries, and must only merge rows within a partition.
    Once a partition has ``fan_in`` segments in the same size tier, they are compacted into one, so segment count and
    write amplification grow logarithmically with the number of batches. Superseded segments written by this run
    are deleted after the ``grace`` period, which gives in-flight reads time to finish.
    """

    table: Table
    fold: MergeFunction = keep_all
    fan_in: int = 8
    grace: timedelta = timedelta(minutes=30)
    _folded: deque[tuple[float, list[PartitionSegment]]] = field(
        default_factory=deque, init=False
    )

    def add(self, df: DataFrame, write_id: str) -> int:
        """Append a batch, whose own rows must already be merged, and return the number of rows written."""
        row_count = self.table.append(df, write_id)
        size_tiers = defaultdict(list)
        for segment in self.table.pieces():
            if segment.size < _FULL_BYTES or self.fold is not keep_all:
                size_tiers[
                    segment.partition,
                    int(math.log(max(segment.size / _TINY_BYTES, 1), self.fan_in)),
                ].append(segment)
        self._fold(
            [
                segment
                for tier in size_tiers.values()
                if len(tier) >= self.fan_in
                for segment in tier
            ]
        )
        return row_count

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        old_segments = self.table.pieces()
        self.table.replace(df)
        self._retire(old_segments)

    def settle(self) -> None:
        """Compact each partition into a single segment, leaving one row per merge key."""
        self._fold(self._split(self.table.pieces()))

    def read(self) -> DataFrame:
        """Return the aggregate of all batches so far. Only partitions with multiple segments are merged on read."""
        segments = self.table.pieces()
        unmerged = self._split(segments) if self.fold is not keep_all else []
        merged_df = self._rows(sorted(set(segments).difference(unmerged)))
        return (
            merged_df.union(
                conform_to_schema(self.fold(self._rows(unmerged)), self.table.schema)
            )
            if unmerged
            else merged_df
        )

    @staticmethod
    def _split(pieces: list[PartitionSegment]) -> list[PartitionSegment]:
        segment_counts = Counter(segment.partition for segment in pieces)
        return [segment for segment in pieces if segment_counts[segment.partition] > 1]

    def _rows(self, pieces: list[PartitionSegment]) -> DataFrame:
        return conform_to_schema(self.table.scan(pieces), self.table.schema)

    def _fold(self, pieces: list[PartitionSegment]) -> None:
        if pieces:
            self.table.replace_pieces(self.fold(self._rows(pieces)), pieces)
        self._retire(pieces)

    def _retire(self, pieces: list[PartitionSegment]) -> None:
        if pieces:
            self._folded.append((time.monotonic() + self.grace.total_seconds(), pieces))
        while self._folded and self._folded[0][0] <= time.monotonic():
            for segment in self._folded.popleft()[1]:
                self._remove_if_own(*segment.folder.split("/"))

    def _remove_if_own(self, write_dir: str, partition_dir: str | None = None) -> None:
        if write_path := self.table.own_writes.get(write_dir):
            if partition_dir:
                (write_path / partition_dir).remove()
            if not partition_dir or not write_path.names():
                self.table.own_writes.pop(write_dir).remove()
