"""End-to-end CLI tests, from argument parsing to output tables."""

from __future__ import annotations

import json

import pytest

from farelane.cli import main
from farelane.sources.table import Table


@pytest.fixture
def run(spark, small_data, tmp_path, capsys):
    """Provide a CLI runner that expands the ``{data}`` and ``{out}`` directory placeholders and returns stdout."""

    def run_command(command: str) -> str:
        assert (
            main([arg.format(data=small_data, out=tmp_path) for arg in command.split()])
            == 0
        )
        return capsys.readouterr().out

    return run_command


def test_queries_are_listed_and_exported(run, tmp_path):
    assert "kpi_summary" in run("list")
    run("query kpi_summary {data} --output {out}/kpis --format json")
    [exported_file] = (tmp_path / "kpis").glob("*.json")
    assert json.loads(exported_file.read_text())["total_trips"] > 0


def test_reports_run_on_batch_and_streaming_tables(run):
    assert "summary" in run("load {data}/meter_trips.parquet {out}/batch")
    assert "Unknown" in run("report boroughs {out}/batch")
    run("publish {data}/meter_trips.parquet {out}/topic {out}/failed")
    run("stream ingest {out}/topic {out}/consumer")
    assert "2024-" in run("report timeseries {out}/consumer/trips")
    assert run("report recent {out}/consumer/trips --limit 3").count("\n|") == 4
    assert "no_vendor" in run("show {out}/failed")


def test_warehouse_commands(spark, run, tmp_path):
    run("adopt {data}/stored_trips.parquet {out}")
    assert "warehouse_rows" in run(
        "deliver gate {data}/processed_trips.parquet {out} --clock 2024-04-08T06:00"
    )
    run("rollups {out}")
    assert "2024-01-15" in run("show {out}/daily_summary --partitions 2024-01-15")
    run("compact {out} --dates 2024-01-15")
    assert "2024-01-15" in Table.open(spark, tmp_path / "trips").partitions()


def test_quality_and_chart_commands(spark, run, tmp_path):
    assert "GPS Coordinates" in run("quality {data}/geo_trips.parquet {out}/reports")
    run("quarantine {data}/geo_trips.parquet {out}")
    assert not Table.open(spark, tmp_path / "quarantined").read().isEmpty()
    assert '"labels"' in run("charts {data}/trip_messages.parquet {out}/charts")


def test_failed_quality_gate_returns_nonzero_exit_code(spark, awkward_data, tmp_path):
    assert (
        main(
            [
                "daily",
                f"{awkward_data}/meter_trips.parquet",
                f"{tmp_path}/topic",
                f"{tmp_path}/daily",
            ]
        )
        == 1
    )
