"""Parquet tables with atomic commits and idempotent writes.

Overwriting a Parquet directory deletes the old data before the new data exists, and retrying an append duplicates
rows. Here every write goes to a new directory and is committed by updating a small state file that lists the
table's *segments* (``pieces``)::

    trips/_state-0.json
    trips/write=6f1c/pickup_date=2024-03-24/part-0.parquet

A job can therefore read the table it is overwriting. A table supports a single writer and concurrent readers.
"""

from __future__ import annotations

import copy
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, substring_index

from farelane.functions.times import date_of, format_iso_time
from farelane.schemas import Schema, conform_to_schema, to_ddl
from farelane.session import with_settings
from farelane.sources.files import scan_parquet_recursive
from farelane.sources.storage import JsonStateStore, StoragePath

UNDATED_PARTITION = "undated"

Partitions = Iterable[str | date]

# Each table partition writes a file regardless of its row count, so stop AQE from coalescing small ones into one task.
_SMALL_FILE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class Partitioning(NamedTuple):
    """Partition spec that derives the partition column ``name`` from the date or hour of a timestamp column."""

    name: str
    time_column: str
    hourly: bool = False

    def label(self) -> Column:
        """Return each row's partition value, such as ``2024-03-25``, ``2024-03-25T07`` or ``undated``."""
        timestamp = col(self.time_column).try_cast("timestamp_ntz")
        value = (
            substring_index(format_iso_time(timestamp), ":", 1)
            if self.hourly
            else date_of(timestamp).cast("string")
        )
        return coalesce(value, lit(UNDATED_PARTITION))

    def labels_in(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in ``df``. The result size is bounded by the partition count."""
        return sorted(
            value for (value,) in df.select(self.label()).distinct().collect()
        )


BY_PICKUP_DATE = Partitioning("pickup_date", "pickup_datetime")
BY_DROPOFF_DATE = Partitioning("dropoff_date", "dropoff_datetime")


class PartitionSegment(NamedTuple):
    """The files that one write added to one partition. An unpartitioned table has the single partition ``""``."""

    folder: str
    partition: str
    size: int

    @property
    def write(self) -> str:
        return self.folder.partition("/")[0].removeprefix("write=")


def _parse_write_id(write_id: str) -> tuple[str, int]:
    if not (match := re.fullmatch(r"([\w-]+)(?:\.(\d+))?", write_id, re.ASCII)):
        raise ValueError(
            f"A write id is a name of letters, digits, '_' and '-', or name.number, unlike {write_id!r}"
        )
    return match[1], int(match[2] or 0)


class Table:
    """A Parquet table with a fixed schema. Use ``Table.create`` or ``Table.open`` to get an instance.

    The constructor does not access storage. Calling ``replace`` on a directly constructed table recreates it atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.schema = dict(schema)
        self.partitioning = partitioning
        self.root = StoragePath(spark, path)
        self.own_writes: dict[str, StoragePath] = {}
        self._pointer = JsonStateStore(self.root)
        self._definition = {
            "schema": self.schema,
            "partitioning": partitioning and list(partitioning),
        }

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table with its stored schema and partitioning."""
        state = cls(spark, path, {})._state()
        return cls(
            spark,
            path,
            state["schema"],
            state["partitioning"] and Partitioning(*state["partitioning"]),
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Create the table if missing. Raise if its definition differs, so loaders cannot mix incompatible rows."""
        table = cls(spark, path, schema, partitioning)
        if not (state := table._pointer.read()):
            table._commit([])
        elif state | table._definition != state:
            raise ValueError(
                f"The table at {table.root} exists with another definition: {state['schema']}"
            )
        return table

    def with_extra_columns(self, extra_schema: Schema) -> Table:
        """Return a handle to this table with extra metadata columns, which other readers do not see."""
        extended_table = copy.copy(self)
        extended_table.schema = {**self.schema, **extra_schema}
        return extended_table

    def pieces(self) -> list[PartitionSegment]:
        return [PartitionSegment(*segment) for segment in self._state()["pieces"]]

    def partitions(self) -> Counter[str]:
        """Return the segment count of each partition that has segments."""
        return Counter(segment.partition for segment in self.pieces())

    def is_filed(self) -> bool:
        """Return whether all rows are in segments rather than adopted or flat files, which every read must scan."""
        return not self._state()["unfiled"]

    def scan(self, pieces: Sequence[PartitionSegment]) -> DataFrame:
        """Read the given segments, including the ``write`` and partition columns for partition pruning."""
        partition_columns = (
            ["write", self.partitioning.name] if self.partitioning else ["write"]
        )
        schema = self.schema | dict.fromkeys(partition_columns, "string")
        if not pieces:
            return conform_to_schema(
                self.spark.range(0).select().limit(0), schema, fill_missing=True
            )
        root = str(self.root)
        paths = (f"{root}/{segment.folder}" for segment in pieces)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", root)
            .parquet(*paths)
        )

    def read(
        self,
        partitions: Partitions | None = None,
        *,
        excluding: Partitions = (),
        labelled: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition. ``labelled`` adds the partition column."""
        state = self._state()
        selected = None if partitions is None else set(map(str, partitions))
        df = self.scan(
            [
                PartitionSegment(*segment)
                for segment in state["pieces"]
                if selected is None or segment[1] in selected
            ]
        )
        if state["unfiled"]:
            flat_df = scan_parquet_recursive(
                self.spark, str(self.root / state["unfiled"]), self.schema
            )
            if self.partitioning:
                partition_col = self.partitioning.label()
                flat_df = flat_df.withColumn(
                    self.partitioning.name, partition_col
                ).where(~partition_col.isin(state["hidden"]))
            df = df.unionByName(flat_df, allowMissingColumns=True)
        if not self.partitioning:
            return df.drop("write")
        partition_col = col(self.partitioning.name)
        df = df.where(
            ~partition_col.isin(*map(str, excluding))
            & (selected is None or partition_col.isin(selected))
        )
        return df.drop("write") if labelled else df.drop("write", partition_col)

    def has_write(self, write_id: str) -> bool:
        """Return whether ``write_id`` was committed. For IDs like ``name.7``, only the high-water mark is stored."""
        writer, sequence_number = _parse_write_id(write_id)
        return self._state()["writers"].get(writer, -1) >= sequence_number

    def append(self, df: DataFrame, write_id: str | None = None) -> int:
        """Append ``df`` and return the number of rows written. Repeating a committed ``write_id`` is a no-op."""
        return (
            0
            if write_id and self.has_write(write_id)
            else self.replace_pieces(df, [], write_id)
        )

    def replace(self, df: DataFrame, *, flat: bool = False) -> int:
        """Atomically overwrite the table. ``flat`` writes it unpartitioned to avoid a small file per partition."""
        row_count, segments = self._write(df, None if flat else self.partitioning)
        flat_dir = segments.pop().folder if flat and segments else None
        self._commit(segments, unfiled=flat_dir, hidden=[])
        return row_count

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, write_id: str | None = None
    ) -> int:
        """Atomically overwrite only the given partitions. Every row of ``df`` must belong to one of them."""
        partitions = set(map(str, partitions))
        old_segments = [
            segment for segment in self.pieces() if segment.partition in partitions
        ]
        hidden_partitions = (
            [] if self.is_filed() else sorted(partitions.union(self._state()["hidden"]))
        )
        return self.replace_pieces(df, old_segments, write_id, hidden=hidden_partitions)

    def replace_pieces(
        self,
        df: DataFrame,
        old_segments: Iterable[PartitionSegment],
        write_id: str | None = None,
        **state_updates,
    ) -> int:
        """Atomically replace ``old_segments`` with ``df`` and return the number of rows written."""
        row_count, new_segments = self._write(df, self.partitioning)
        self._commit(
            sorted(set(self.pieces()).difference(old_segments)) + new_segments,
            write_id,
            **state_updates,
        )
        return row_count

    def adopt(self, path: str) -> None:
        """Register the Parquet files at ``path`` as the table's data, without copying, until the next ``replace``."""
        source_path = StoragePath(self.spark, path)
        if not source_path.exists():
            raise FileNotFoundError(str(source_path))
        self._commit([], unfiled=str(source_path), hidden=[])

    def unused_writes(self) -> list[str]:
        """List directories orphaned by failed or superseded writes. Delete them only while no writer is active."""
        live_dirs = {
            self._state()["unfiled"],
            *(f"write={segment.write}" for segment in self.pieces()),
        }
        return [
            str(self.root / name)
            for name in self.root.names()
            if name.startswith("write=") and name not in live_dirs
        ]

    def _state(self) -> dict:
        if not (state := self._pointer.read()):
            raise FileNotFoundError(f"There is no table at {self.root}")
        return state

    def _commit(
        self,
        pieces: list[PartitionSegment],
        write_id: str | None = None,
        **state_updates,
    ) -> None:
        state = self._pointer.read() or {"writers": {}, "unfiled": None}
        state |= self._definition | state_updates | {"pieces": pieces}
        state["writers"].update([_parse_write_id(write_id)] if write_id else [])
        self._pointer.write(state)

    def _write(
        self, df: DataFrame, partitioning: Partitioning | None
    ) -> tuple[int, list[PartitionSegment]]:
        df = conform_to_schema(df, self.schema)
        write_dir = self.root.new_child("write=")
        observation = Observation()
        partition_by = [partitioning.name] if partitioning else []
        if partitioning:
            # Rebalance to write one file per small partition and split skewed partitions across tasks.
            df = (
                with_settings(df, _SMALL_FILE_SETTINGS)
                .withColumn(*partition_by, partitioning.label())
                .hint("rebalance", *partition_by)
            )
        df.observe(observation, count("*").alias("rows")).write.mode(
            "append"
        ).partitionBy(*partition_by).parquet(str(write_dir))
        if not (row_count := observation.get["rows"]):
            write_dir.remove()
            return 0, []
        self.own_writes[dir_name := write_dir.name] = write_dir
        if not partitioning:
            return row_count, [PartitionSegment(dir_name, "", write_dir.size())]
        sizes = {name: (write_dir / name).size() for name in write_dir.names()}
        return row_count, [
            PartitionSegment(f"{dir_name}/{name}", name.partition("=")[2], size)
            for name, size in sizes.items()
        ]
