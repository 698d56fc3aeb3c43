"""Jobs that load a folder of delivered trip files into the warehouse by append, upsert or quality-gated append."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour, lit, when

from farelane.functions.numbers import replace_nan_with_null
from farelane.functions.times import date_of
from farelane.operators import gate, reports, rollups
from farelane.operators.adapters import union_by_name
from farelane.operators.joins import join_null_safe
from farelane.operators.trip_versions import (
    TRIP_KEY_COLUMNS,
    has_trip_id,
    deduplicate_deliveries,
    with_trip_key,
)
from farelane.plans.sections import union_report_sections
from farelane.plans.warehouse import (
    Warehouse,
    get_daily_summary_table,
    load_append,
    refresh_daily_summary,
    refresh_daily_summary_partitions,
    refresh_hourly_stats,
    with_ingestion_time,
)
from farelane.run_report import RunTimer, RunReport
from farelane.schemas import DELIVERY_FILE_SCHEMA, get_schema
from farelane.sources.files import read_deliveries
from farelane.sources.storage import StoragePath
from farelane.sources.table import BY_PICKUP_DATE, Table
from farelane.workspace import materialize

_REPORT_SCHEMA = {
    "place": "int",
    "borough": "string",
    "trips": "bigint",
    **dict.fromkeys(("revenue", "avg_fare", "avg_distance", "avg_tip_pct"), "double"),
    **dict.fromkeys(("first_trip", "last_trip"), "timestamp_ntz"),
}
_INTAKE_SCHEMA = {"source_folder": "string", "intake": "int"}


def _build_load_id(source: str, warehouse: Warehouse, clock: datetime) -> str:
    """Build an idempotency key, so that a run with the same folder and ``clock`` is treated as a retry."""
    folder = str(StoragePath(warehouse.spark, source))
    return f"load-{clock:%Y%m%dT%H%M%S%f}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def build_warehouse_report(
    hourly_totals: DataFrame, borough_limit: int = 10
) -> DataFrame:
    """Build the ``summary``, ``hourly`` and revenue-ranked ``borough`` sections from ``borough_hours`` output."""
    summary = rollups.pooled_hours(hourly_totals).withColumn("place", lit(0))
    hourly = rollups.pooled_hours(
        hourly_totals, hour("hour_start").alias("place")
    ).dropna(subset=["place"])
    ranking = reports.rank_boroughs_by_revenue(
        rollups.pooled_hours(hourly_totals, "borough"), borough_limit
    )
    return union_report_sections(
        _REPORT_SCHEMA,
        summary=summary.select(
            "place",
            "trips",
            "revenue",
            "avg_fare",
            "avg_distance",
            "first_trip",
            "last_trip",
        ),
        hourly=hourly.select("place", "trips", "avg_fare"),
        borough=ranking.select(
            "place", "borough", "trips", "revenue", "avg_distance", "avg_tip_pct"
        ),
    )


def append_rollup_and_report(
    source: str, warehouse: Warehouse, clock: datetime
) -> RunReport:
    """Append every delivered row, rebuild the hourly and daily rollups, and report on the whole warehouse."""
    timer = RunTimer("append_rollup_and_report")
    deliveries = read_deliveries(warehouse.spark, source)
    appended_count = load_append(
        deliveries, warehouse, clock, _build_load_id(source, warehouse, clock)
    )
    hourly_totals = materialize(
        rollups.borough_hours(warehouse.trips.read()), "borough-hours"
    )
    row_counts = {
        "trips": hourly_totals.agg(F.sum("trips")).first()[0] or 0,
        **refresh_hourly_stats(warehouse, hourly_totals).counts,
        **refresh_daily_summary(warehouse, hourly_totals).counts,
    }
    return timer.finish(
        build_warehouse_report(hourly_totals), appended=appended_count, **row_counts
    )


def refresh_changed_days(
    source: str, warehouse: Warehouse, clock: datetime
) -> RunReport:
    """Incrementally load new files and rewrite only the affected date partitions of ``daily_summary``.

    Files are recorded in ``loaded_files`` before their rows are written, and each run first completes any
    interrupted previous run, so the refresh is idempotent regardless of ``clock``. The result is the whole rollup,
    with the dates of the latest batch of files marked ``refreshed``. An empty rollup is built in full first.
    """
    timer = RunTimer("refresh_changed_days")
    spark = warehouse.spark
    source = str(StoragePath(warehouse.spark, source))
    log = warehouse.table("loaded_files", {"source_path": "string", **_INTAKE_SCHEMA})
    summary = get_daily_summary_table(warehouse)
    if summary.read().isEmpty():
        refresh_daily_summary(warehouse)
    warehouse.file_trips()

    def load_batch(intake_id: int, folder: str) -> tuple[int, list[str]]:
        files = log.read().where(col("intake") == intake_id)
        write_id = f"refresh.{intake_id}"
        deliveries = read_deliveries(spark, folder).join(
            files, "source_path", "left_semi"
        )
        appended_count = load_append(deliveries, warehouse, clock, write_id)
        dates = BY_PICKUP_DATE.labels_in(deliveries)
        if not summary.has_write(write_id):
            refresh_daily_summary_partitions(warehouse, dates, write_id)
        return appended_count, dates

    intake_id, folder = _get_latest_intake(log)
    if intake_id and not summary.has_write(f"refresh.{intake_id}"):
        load_batch(intake_id, folder)
    if log.append(
        _find_new_files(
            read_deliveries(spark, source).select("source_path").distinct(),
            log,
            source,
            intake_id + 1,
        )
    ):
        intake_id, folder = intake_id + 1, source
    appended_count, dates = (
        load_batch(intake_id, folder) if folder == source else (0, [])
    )
    result = summary.read().withColumn(
        "refreshed", summary.partitioning.label().isin(dates)
    )
    return timer.finish(result, appended=appended_count, days=len(dates))


def _get_latest_intake(log: Table) -> tuple[int, str | None]:
    """Return the intake id and source folder of the last run that logged files, or ``(0, None)`` if none has."""
    return log.read().select("intake", "source_folder").orderBy(
        desc("intake")
    ).first() or (0, None)


def _find_new_files(
    files: DataFrame, log: Table, source: str, intake_id: int
) -> DataFrame:
    """Return the files in ``source`` that are not yet logged, adding ``source_folder`` and ``intake`` columns."""
    logged_files = log.read().where(col("source_folder") == source)
    intake_columns = {"source_folder": lit(source), "intake": lit(intake_id)}
    return files.join(logged_files, "source_path", "left_anti").withColumns(
        intake_columns
    )


def _find_existing_keys(warehouse: Warehouse, incoming_trips: DataFrame) -> DataFrame:
    """Return the incoming trip keys that already exist in the warehouse, with their stored pickup dates.

    Dropoff time is part of the key, so only partitions containing one of the incoming dropoff dates are read.
    """
    candidates = with_trip_key(
        warehouse.trips.read(warehouse.dates_ending_like(incoming_trips))
    )
    matches = join_null_safe(candidates, incoming_trips, TRIP_KEY_COLUMNS, "left_semi")
    return matches.select(
        *TRIP_KEY_COLUMNS, date_of("pickup_datetime").alias("pickup_datetime")
    ).distinct()


def _upsert(
    trips: DataFrame, incoming_trips: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Drop the trips matching ``existing_keys``, add ``incoming_trips``, and label each row with its ``action``."""
    unchanged_trips = join_null_safe(
        with_trip_key(trips), existing_keys, TRIP_KEY_COLUMNS, "left_anti"
    ).withColumn("action", lit("kept"))
    updated_keys = existing_keys.select(
        *TRIP_KEY_COLUMNS, lit("updated").alias("action")
    ).distinct()
    return union_by_name(
        [
            unchanged_trips,
            join_null_safe(
                incoming_trips, updated_keys, TRIP_KEY_COLUMNS, "left"
            ).fillna("inserted", ["action"]),
        ]
    )


def merge_deliveries(source: str, warehouse: Warehouse, clock: datetime) -> RunReport:
    """Upsert delivered trips, so that resent and corrected trips replace their earlier versions.

    Only the pickup date partitions of the incoming and replaced rows are rewritten. Rows without an id are
    quarantined in ``trips_without_id``. The result is the whole trip table, with each row's ``action``:
    ``inserted``, ``updated`` or ``kept``.
    """
    timer = RunTimer("merge_deliveries")
    deliveries = read_deliveries(warehouse.spark, source)
    quarantine = warehouse.table("trips_without_id", DELIVERY_FILE_SCHEMA)
    quarantined_count = quarantine.append(
        deliveries.where(~has_trip_id()), _build_load_id(source, warehouse, clock)
    )

    trips_table = warehouse.trips
    incoming_trips = materialize(
        with_ingestion_time(deduplicate_deliveries(deliveries), clock),
        "winning-deliveries",
    )
    existing_keys = materialize(
        _find_existing_keys(warehouse, incoming_trips), "outdated-trips"
    )
    dates = trips_table.partitioning.labels_in(
        union_by_name([incoming_trips, existing_keys])
    )
    table_with_action = trips_table.with_extra_columns({"action": "string"})
    rewritten_count = table_with_action.replace_partitions(
        _upsert(trips_table.read(dates), incoming_trips, existing_keys), dates
    )

    merged = union_by_name(
        [table_with_action.read(dates), trips_table.read(excluding=dates)]
    ).fillna("kept", ["action"])
    return timer.finish(
        replace_nan_with_null(merged),
        rewritten=rewritten_count,
        set_aside=quarantined_count,
    )


def gate_deliveries(
    source: str,
    warehouse: Warehouse,
    clock: datetime,
    threshold: float = gate.DEFAULT_QUALITY_THRESHOLD,
) -> RunReport:
    """Append the delivered files that pass the quality gate, and quarantine the rest in ``refused_deliveries``.

    Gate results are recorded in ``delivery_log`` before any trip is written, and logged files are never
    re-evaluated. Each run first completes the previous one, in case it was interrupted between the two steps.
    The result is this folder's log entries, with ``warehouse_rows`` as the running row count after each file.
    """
    timer = RunTimer("gate_deliveries")
    spark = warehouse.spark
    source = str(StoragePath(warehouse.spark, source))
    gate_results = gate.score_delivery_files(read_deliveries(spark, source), threshold)
    log = warehouse.table(
        "delivery_log",
        {**get_schema(gate_results), "warehouse_rows": "bigint", **_INTAKE_SCHEMA},
    )
    quarantine = warehouse.table("refused_deliveries", DELIVERY_FILE_SCHEMA)

    def load_batch(intake_id: int, folder: str) -> dict[str, int]:
        write_id = f"intake.{intake_id}"
        if quarantine.has_write(write_id):
            return {}
        deliveries = read_deliveries(spark, folder)
        files = log.read().where(col("intake") == intake_id)
        accepted = deliveries.join(files.where("accepted"), "source_path", "left_semi")
        rejected = deliveries.join(
            files.where("NOT accepted"), "source_path", "left_semi"
        )
        appended_count = load_append(accepted, warehouse, clock, write_id)
        return {
            "appended": appended_count,
            "refused": quarantine.append(rejected, write_id),
        }

    intake_id, folder = _get_latest_intake(log)
    if intake_id:
        load_batch(intake_id, folder)

    # The unpartitioned window is safe: it has one row per file, no more than the file listing Spark already holds.
    running_row_count = F.sum(
        when(col("accepted"), col("row_count")).otherwise(0)
    ).over(Window.orderBy("source_path"))
    new_files = _find_new_files(gate_results, log, source, intake_id + 1)
    new_file_count = log.append(
        new_files.withColumn(
            "warehouse_rows", warehouse.trips.read().count() + running_row_count
        )
    )
    load_counts = load_batch(intake_id + 1, source) if new_file_count else {}
    return timer.finish(
        log.read().where(col("source_folder") == source).drop(*_INTAKE_SCHEMA),
        new_files=new_file_count,
        **load_counts,
    )
