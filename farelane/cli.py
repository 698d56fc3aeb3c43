"""Run a job or a query on cab trips. Counts and timings are logged; small results are printed."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import adapters, gate, profiling, reports
from farelane.plans import (
    batch_load,
    chart_feed,
    daily_run,
    deliveries,
    publishing,
    quality_checks,
)
from farelane.plans.backfill import backfill
from farelane.plans.recovery import recover_messages
from farelane.plans.replay import BATCH_ROWS, replay_in_batches
from farelane.plans.warehouse import (
    Warehouse,
    compact_trips,
    refresh_daily_sketches,
    refresh_daily_summary,
    refresh_hourly_stats,
    refresh_minute_rollup,
)
from farelane.queries.catalog import all_queries
from farelane.run_report import log
from farelane.schemas import STORED_TRIP_SCHEMA, ZONE_SCHEMA
from farelane.session import build_session
from farelane.sources.files import scan_parquet, read_parquet_stream
from farelane.sources.monthly import read_periods
from farelane.sources.table import Table
from farelane.sources.topics import Topic, open_topic
from farelane.streaming import ingest, live, monitoring
from farelane.streaming.job import DEFAULT_TRIGGER_INTERVAL

Options = argparse.Namespace

_INCREMENTAL_JOBS = {
    "append": deliveries.append_rollup_and_report,
    "refresh": deliveries.refresh_changed_days,
    "merge": deliveries.merge_deliveries,
    "gate": deliveries.gate_deliveries,
}

_TOPIC_STREAMS = {
    "ingest": ingest.ingest_trips,
    "ingest-typed": ingest.ingest_typed_trips,
    "dedup": ingest.deduplicate_messages,
    "upsert": ingest.upsert_trips,
    "minute-rollup": live.minute_rollup,
    "busy-spells": live.zone_busy_spells,
    "audit": monitoring.audit_messages,
    "metrics": monitoring.ingest_metrics,
    "quality-alerts": monitoring.quality_alerts,
    "refund-alerts": monitoring.refund_alerts,
}
_TRIP_STREAMS = {"kpis": live.live_kpis, "late-trips": live.divert_late_trips}

_REPORTS = {
    "summary": reports.kpi_summary,
    "hourly": reports.hourly_pattern,
    "peak-hours": reports.peak_hours,
    "boroughs": reports.borough_stats,
    "payments": reports.payment_breakdown,
    "timeseries": reports.revenue_timeseries,
    "segments": reports.segment_kpis,
    "gate": gate.quality_gate,
}
_TOP_N_REPORTS = {
    "recent": reports.recent_trips,
    "top-zones": reports.top_pickup_zones,
    "top-boroughs": reports.top_boroughs,
}


def _open_topic_from_options(
    spark: SparkSession, address: str, options: Options
) -> Topic:
    return open_topic(spark, address, options.batch_size, dict(options.option))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query over a folder of tables."""
    return all_queries()[options.name](spark, options.data_dir)


def _explore(spark: SparkSession, options: Options) -> DataFrame:
    """Profile a folder of monthly files: rows per file, filled values per column, and quick figures."""
    trips = adapters.union_periods(*read_periods(spark, options.source))
    profiling.file_row_counts(trips).show(options.rows, truncate=False)
    profiling.profile_columns(trips).show(len(trips.columns), truncate=False)
    return profiling.compute_quick_stats(adapters.from_raw_names(trips))


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Replace a trip table with the clean rows of the monthly files, and report on it."""
    return batch_load.batch_load_and_report(
        spark, options.source, options.table, recreate=options.recreate
    ).result


def _adopt(spark: SparkSession, options: Options) -> None:
    """Start a warehouse from exported trips, without copying them."""
    Warehouse(spark, options.warehouse).trips.adopt(options.source)


def _deliver(spark: SparkSession, options: Options) -> DataFrame:
    """Bring delivered files into a warehouse."""
    return _INCREMENTAL_JOBS[options.how](
        options.source, Warehouse(spark, options.warehouse), options.clock
    ).result


def _rollups(spark: SparkSession, options: Options) -> None:
    """Rebuild all of a warehouse's rollups."""
    for refresh in (
        refresh_minute_rollup,
        refresh_hourly_stats,
        refresh_daily_summary,
        refresh_daily_sketches,
    ):
        refresh(Warehouse(spark, options.warehouse))


def _compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a warehouse's trips without the copies of repeated loads."""
    compact_trips(Warehouse(spark, options.warehouse), options.dates)


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the monthly files as keyed sixteen-field messages."""
    topic = _open_topic_from_options(spark, options.topic, options)
    publishing.publish_trip_messages(
        spark, options.source, topic, options.failed_table, options.clock, options.id
    )


def _publish_slim(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the monthly files as unkeyed twelve-field messages."""
    topic = _open_topic_from_options(spark, options.topic, options)
    return publishing.publish_slim_messages(
        spark, options.source, topic, options.limit, options.id
    ).result


def _backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Load a trip table and fill a topic from monthly files of any layouts."""
    topic = _open_topic_from_options(spark, options.topic, options)
    return backfill(spark, options.source, options.target, topic, options.clock).result


def _replay(spark: SparkSession, options: Options) -> DataFrame:
    """Publish the monthly files in paced batches, and log each batch."""
    arguments = (
        options.source,
        _open_topic_from_options(spark, options.topic, options),
        options.log_table,
        options.clock,
    )
    pause = timedelta(seconds=options.pause)
    return replay_in_batches(
        spark, *arguments, options.batch_size or BATCH_ROWS, pause, wait=options.wait
    ).result


def _recover(spark: SparkSession, options: Options) -> DataFrame:
    """Repair what can be saved of a stopped consumer's rejected messages, and load it."""
    quarantine = Table.open(spark, options.quarantine)
    trips = Table.open(spark, options.table)
    return (
        recover_messages(quarantine, trips, options.clock)
        .result.groupBy("outcome")
        .count()
    )


def _unused(spark: SparkSession, options: Options) -> None:
    """List the folders of a table that it no longer needs."""
    print(*Table.open(spark, options.table).unused_writes(), sep="\n")


def _stream(spark: SparkSession, options: Options) -> DataFrame:
    """Process what is new on a topic or in a folder, once or at an interval."""
    if options.job in _TOPIC_STREAMS:
        job = _TOPIC_STREAMS[options.job](
            _open_topic_from_options(spark, options.source, options), options.target
        )
    elif options.job in _TRIP_STREAMS:
        trips = read_parquet_stream(
            spark,
            options.source,
            STORED_TRIP_SCHEMA,
            options.batch_size,
            dict(options.option),
        )
        job = _TRIP_STREAMS[options.job](trips, options.target)
    elif options.job == "files":
        job = ingest.load_files(
            spark,
            options.source,
            options.target,
            options.batch_size,
            dict(options.option),
        )
    elif options.zones:
        zones = scan_parquet(spark, options.zones, ZONE_SCHEMA)
        job = live.zone_demand(
            _open_topic_from_options(spark, options.source, options),
            zones,
            options.target,
        )
    else:
        raise SystemExit("zone-demand needs --zones")
    if options.every is None:
        return job.run().result
    job.start(options.every).awaitTermination()
    return job.result()


def _daily(spark: SparkSession, options: Options) -> DataFrame:
    """Publish new files, consume them, check the quality gate and report. A failed gate exits with 1."""
    arguments = (
        options.source,
        _open_topic_from_options(spark, options.topic, options),
        options.target,
        options.clock,
    )
    return daily_run.daily_ingest_gate_report(
        spark, *arguments, options.threshold
    ).result


def _quality(spark: SparkSession, options: Options) -> DataFrame:
    """Score trips with coordinates on fifteen checks and save the report."""
    arguments = (
        options.source,
        options.report_folder,
        options.clock,
        options.sample_size,
    )
    return quality_checks.run_quality_report(spark, *arguments).result


def _quarantine(spark: SparkSession, options: Options) -> None:
    """Split trips with coordinates into a valid and a quarantined table."""
    quality_checks.quarantine_invalid_trips(
        scan_parquet(spark, options.source), options.target
    )


def _charts(spark: SparkSession, options: Options) -> DataFrame:
    """Rebuild the dashboard's chart feed from a topic."""
    feed = chart_feed.publish_chart_feed(
        _open_topic_from_options(spark, options.topic, options), options.table
    )
    return feed.result.select("chart", "json")


def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Show a dashboard report on any trip table, whichever job loaded it."""
    trips = adapters.canonical_from_stored(Table.open(spark, options.table).read())
    top = _TOP_N_REPORTS.get(options.name)
    report = reports.format_for_display(
        top(trips, options.limit) if top else _REPORTS[options.name](trips)
    )
    return report.orderBy(report.columns[0])


def _show(spark: SparkSession, options: Options) -> DataFrame:
    """Show or export a table that a job has written."""
    return Table.open(spark, options.table).read(options.partitions)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelane", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the ready-made queries.")

    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    shared.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to print"
    )
    shared.add_argument(
        "--output", help="a new folder for the whole result, instead of printing"
    )
    shared.add_argument(
        "--format", choices=("parquet", "json"), default="parquet", help="of --output"
    )

    def command(
        run: Callable, *paths: str, clock: bool = False, **choices
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        own = commands.add_parser(
            name, parents=[shared], help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for argument, values in choices.items():
            own.add_argument(
                argument, choices=values, metavar=argument, help="one of: %(choices)s"
            )
        for path in paths:
            own.add_argument(path)
        if "topic" in paths or run is _stream:
            about = "messages from Kafka, files from a folder, or rows of a replay, per batch"
            own.add_argument("--batch-size", type=int, help=about)
            about = "an option for the Kafka connector or the file source and writer; may be repeated"
            own.add_argument(
                "--option",
                type=_setting,
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help=about,
            )
        if clock:
            about = "the load time; repeat it to retry a run (default: now)"
            own.add_argument(
                "--clock",
                type=datetime.fromisoformat,
                default=datetime.now(),
                help=about,
            )
        return own

    command(_query, "data_dir", name=list(all_queries()))
    command(_explore, "source")
    command(_load, "source", "table").add_argument("--recreate", action="store_true")
    command(_adopt, "source", "warehouse")
    command(_deliver, "source", "warehouse", clock=True, how=list(_INCREMENTAL_JOBS))
    command(_rollups, "warehouse")
    command(_compact, "warehouse").add_argument(
        "--dates", nargs="+", type=date.fromisoformat
    )
    publish = command(_publish, "source", "topic", "failed_table", clock=True)
    publish_slim = command(_publish_slim, "source", "topic")
    publish_slim.add_argument(
        "--limit", type=int, help="publish only the first rows, as a trial"
    )
    for publisher in (publish, publish_slim):
        publisher.add_argument(
            "--id", help="a name for the publication; repeat it to retry a run"
        )
    command(_backfill, "source", "topic", "target", clock=True)
    replay = command(_replay, "source", "topic", "log_table", clock=True)
    replay.add_argument(
        "--pause", type=float, default=0.1, help="seconds between batches"
    )
    replay.add_argument(
        "--wait",
        action="store_true",
        help="really wait, instead of only stamping the times",
    )
    command(_recover, "quarantine", "table", clock=True)
    command(_unused, "table")
    stream = command(
        _stream,
        "source",
        "target",
        job=[*_TOPIC_STREAMS, *_TRIP_STREAMS, "files", "zone-demand"],
    )
    stream.add_argument(
        "--every",
        nargs="?",
        const=DEFAULT_TRIGGER_INTERVAL,
        help="keep running (every %(const)s)",
    )
    stream.add_argument("--zones", help="the zone table, for zone-demand")
    daily = command(_daily, "source", "topic", "target", clock=True)
    daily.add_argument(
        "--threshold", type=float, default=gate.DEFAULT_QUALITY_THRESHOLD
    )
    command(_quality, "source", "report_folder", clock=True).add_argument(
        "--sample-size", type=int
    )
    command(_quarantine, "source", "target")
    command(_charts, "topic", "table")
    command(_report, "table", name=[*_REPORTS, *_TOP_N_REPORTS]).add_argument(
        "--limit", type=int, default=10
    )
    command(_show, "table").add_argument(
        "--partitions", nargs="+", help="such as 2024-03-25"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        result = options.run(spark, options)
    except gate.QualityGateError as failure:
        log.error("%s", failure)
        return 1
    if result is not None and options.output:
        result.write.save(options.output, options.format)
    elif result is not None:
        in_order = (
            result.orderBy(*result.columns[:2])
            if "section" in result.columns
            else result
        )
        in_order.show(options.rows, truncate=False)
    return 0
