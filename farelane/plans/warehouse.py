"""The warehouse: the trips table, its rollup tables, and the jobs that maintain them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.functions.numbers import replace_nan_with_null
from farelane.functions.times import time_literal
from farelane.operators import rollups, sketches
from farelane.operators.trip_versions import deduplicate_stored_trips
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import STORED_TRIP_SCHEMA, Schema, get_schema
from farelane.sources.table import (
    BY_DROPOFF_DATE,
    BY_PICKUP_DATE,
    Partitioning,
    Partitions,
    Table,
)

_BY_TRIP_DATE = Partitioning("pickup_date", "trip_date")


class Warehouse:
    """A set of tables under one root directory, each created on first access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def table(
        self, name: str, schema: Schema, partitioning: Partitioning | None = None
    ) -> Table:
        """Return the named table, creating it if it does not exist."""
        return Table.create(self.spark, f"{self.root}/{name}", schema, partitioning)

    @cached_property
    def trips(self) -> Table:
        """The uncleaned trips table, partitioned by pickup date. Use ``adopt`` to initialize it from an export."""
        return self.table("trips", STORED_TRIP_SCHEMA, BY_PICKUP_DATE)

    def file_trips(self) -> None:
        """Rewrite adopted trips into date partitions, if not done already, to enable partition pruning."""
        if not self.trips.is_filed():
            self.trips.replace(self.trips.read())

    def dates_ending_like(self, other_trips: DataFrame) -> list[str]:
        """Return the pickup date partitions that share a dropoff date, null included, with ``other_trips``.

        Timestamps can be off by years, so a fixed lookback window would miss matches. Instead, the small index table
        ``trip_days`` stores the pickup and dropoff date pairs of each write, and each write is indexed only once.
        """
        self.file_trips()
        date_index = self.table(
            "trip_days",
            dict.fromkeys(("trips_write", "pickup_date", "dropoff_date"), "string"),
        )
        indexed_writes = {
            write
            for (write,) in date_index.read().select("trips_write").distinct().collect()
        }
        pieces = self.trips.pieces()
        dropoff_date = BY_DROPOFF_DATE.label().alias("dropoff_date")
        if unindexed_pieces := [
            piece for piece in pieces if piece.write not in indexed_writes
        ]:
            new_entries = (
                self.trips.scan(unindexed_pieces)
                .select("write", "pickup_date", dropoff_date)
                .distinct()
            )
            stale_writes = indexed_writes - {piece.write for piece in pieces}
            date_index.replace(
                date_index.read()
                .where(~col("trips_write").isin(stale_writes))
                .union(new_entries)
            )
        matches = date_index.read().join(
            other_trips.select(dropoff_date).distinct(), "dropoff_date", "left_semi"
        )
        return [date for (date,) in matches.select("pickup_date").distinct().collect()]


def with_ingestion_time(trips: DataFrame, ingestion_time: datetime) -> DataFrame:
    """Prepare trips for storage by replacing NaN with null and adding the ``ingestion_time`` column."""
    return replace_nan_with_null(trips).withColumn(
        "ingestion_time", time_literal(ingestion_time)
    )


def load_append(
    trips: DataFrame,
    warehouse: Warehouse,
    ingestion_time: datetime,
    load_id: str | None = None,
) -> int:
    """Append trips without filtering and return the row count. Rerunning a completed ``load_id`` is a no-op."""
    return warehouse.trips.append(with_ingestion_time(trips, ingestion_time), load_id)


def refresh_rollup(
    name: str,
    rollup: DataFrame,
    warehouse: Warehouse,
    partitioning: Partitioning | None = None,
) -> RunReport:
    """Overwrite a rollup table with new aggregates and return a report containing the written rows."""
    timer = RunTimer(name)
    table = warehouse.table(name, get_schema(rollup), partitioning)
    row_count = table.replace(rollup, flat=True)
    return timer.finish(table.read(), **{name: row_count})


def _get_borough_hours(warehouse: Warehouse, hours: DataFrame | None) -> DataFrame:
    return rollups.borough_hours(warehouse.trips.read()) if hours is None else hours


def refresh_hourly_stats(
    warehouse: Warehouse, hours: DataFrame | None = None
) -> RunReport:
    """Rebuild ``hourly_stats`` from the trips table, or from precomputed ``borough_hours`` if provided."""
    return refresh_rollup(
        "hourly_stats",
        rollups.hourly_stats(_get_borough_hours(warehouse, hours)),
        warehouse,
    )


def refresh_daily_summary(
    warehouse: Warehouse, hours: DataFrame | None = None
) -> RunReport:
    """Rebuild ``daily_summary`` from the trips table, or from precomputed ``borough_hours`` if provided.

    Use ``refresh_daily_summary_partitions`` to overwrite individual dates afterwards.
    """
    return refresh_rollup(
        "daily_summary",
        rollups.daily_summary(_get_borough_hours(warehouse, hours)),
        warehouse,
        _BY_TRIP_DATE,
    )


def refresh_minute_rollup(
    warehouse: Warehouse, dimensions: Sequence[str] = rollups.MINUTE_DIMENSIONS
) -> RunReport:
    """Rebuild ``minute_rollup`` over the given dimensions."""
    return refresh_rollup(
        "minute_rollup",
        rollups.minute_rollup(warehouse.trips.read(), dimensions),
        warehouse,
    )


def refresh_daily_sketches(warehouse: Warehouse) -> RunReport:
    """Rebuild ``daily_sketches``, which supports approximate distinct counts over any date range."""
    return refresh_rollup(
        "daily_sketches",
        sketches.build_daily_sketches(warehouse.trips.read()),
        warehouse,
    )


def get_daily_summary_table(warehouse: Warehouse) -> Table:
    summary = rollups.daily_summary(rollups.borough_hours(warehouse.trips.read([])))
    return warehouse.table("daily_summary", get_schema(summary), _BY_TRIP_DATE)


def refresh_daily_summary_partitions(
    warehouse: Warehouse, dates: Partitions, write_id: str | None = None
) -> None:
    """Recompute the given date partitions of ``daily_summary``, reading only the trips for those dates."""
    dates = list(dates)
    warehouse.file_trips()
    summary = rollups.daily_summary(rollups.borough_hours(warehouse.trips.read(dates)))
    warehouse.table(
        "daily_summary", get_schema(summary), _BY_TRIP_DATE
    ).replace_partitions(summary, dates, write_id)


def compact_trips(warehouse: Warehouse, dates: Partitions | None = None) -> RunReport:
    """Rewrite the trips table, or the given pickup date partitions, removing duplicates from repeated loads.

    The report's result contains the deduplicated rows, with ``copies`` counting the rows that each one replaces.
    """
    timer = RunTimer("compact_trips")
    table = warehouse.trips.with_extra_columns({"copies": "bigint"})
    dates = None if dates is None else list(dates)
    deduplicated = deduplicate_stored_trips(warehouse.trips.read(dates))
    row_count = (
        table.replace(deduplicated)
        if dates is None
        else table.replace_partitions(deduplicated, dates)
    )
    return timer.finish(table.read(dates), kept=row_count)
