"""Tables remain consistent after failed, retried and partial writes."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from farelane.sources.table import BY_PICKUP_DATE, UNDATED_PARTITION, Table
from tests.builders import offset_from_noon, make_df, values, write_file
from tests.comparing import get_executed_plan
from tests.faults import stopped_before_commit, with_failing_tasks
from tests.settings import temporary_settings

SCHEMA = {"name": "string", "pickup_datetime": "timestamp_ntz"}
MONDAY = date(2024, 3, 25)
TUESDAY = date(2024, 3, 26)


def make_records(**days_after_monday: int | None) -> list[dict]:
    return [
        {
            "name": name,
            "pickup_datetime": None if days is None else offset_from_noon(days=days),
        }
        for name, days in days_after_monday.items()
    ]


def names(df) -> str:
    return "".join(sorted(values(df, "name")))


@pytest.fixture
def rows(spark):
    return lambda **days_after_monday: make_df(
        spark, SCHEMA, make_records(**days_after_monday)
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table.create(spark, tmp_path / "trips", SCHEMA, BY_PICKUP_DATE)


def test_new_table_is_empty_with_declared_schema_and_partitioning(spark, table):
    reopened = Table.open(spark, table.root)
    assert reopened.read().dtypes == list(SCHEMA.items())
    assert reopened.read().isEmpty()
    assert reopened.partitioning == BY_PICKUP_DATE


def test_missing_table_cannot_be_opened(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table.open(spark, tmp_path)


def test_create_preserves_existing_rows_and_rejects_definition_mismatch(
    spark, table, rows
):
    table.append(rows(a=0))
    assert names(Table.create(spark, table.root, SCHEMA, BY_PICKUP_DATE).read()) == "a"
    with pytest.raises(ValueError, match="another definition"):
        Table.create(spark, table.root, {"name": "string"})


def test_replace_overwrites_schema_and_rows_atomically(spark, table, rows):
    table.append(rows(a=0))
    redefined_table = Table(spark, table.root, {"name": "string"})
    with stopped_before_commit("trips"):
        redefined_table.replace(rows(b=0))
    assert Table.open(spark, table.root).read().collect() == [("a", offset_from_noon())]
    redefined_table.replace(rows(b=0))
    assert Table.open(spark, table.root).read().collect() == [("b",)]


def test_append_with_write_id_is_idempotent(table, rows):
    assert [
        table.append(rows(a=0, b=None), write_id) for write_id in ("one", "one", "two")
    ] == [2, 0, 2]
    assert names(table.read()) == "aabb"
    table.replace(table.read().distinct())
    assert table.append(rows(a=0), "one") == 0


def test_append_rejects_path_traversal_in_write_id(table, rows):
    with pytest.raises(ValueError, match="write id"):
        table.append(rows(a=0), "../elsewhere")


def test_task_failure_preserves_existing_rows(table, rows):
    table.replace(rows(a=0))
    with pytest.raises(Exception, match="bad row"):
        table.replace(table.read().withColumn("name", raise_error(lit("bad row"))))
    assert names(table.read()) == "a"


def test_retried_tasks_write_and_count_each_row_once(table, rows):
    assert table.replace(with_failing_tasks(rows(a=0, b=1)), flat=True) == 2
    assert table.append(with_failing_tasks(rows(c=0, d=1))) == 2
    assert names(table.read()) == "abcd"


def test_uncommitted_append_is_invisible_and_can_be_retried(table, rows):
    with stopped_before_commit("trips"):
        table.append(rows(a=0), "load")
    assert table.read().isEmpty()
    assert table.append(rows(a=0), "load") == 1
    assert names(table.read()) == "a"
    [orphaned_dir] = table.unused_writes()
    assert not any(
        Path(orphaned_dir).name in path for path in table.read().inputFiles()
    )


def test_truncated_state_file_falls_back_to_previous_commit(table, rows, tmp_path):
    table.append(rows(a=0), "load.1")
    table.append(rows(b=0), "load.2")
    # Deliberately truncate the latest state file to simulate a partial write.
    latest_state_file = max(
        (tmp_path / "trips").glob("_state-*"),
        key=lambda state_file: state_file.stat().st_size,
    )
    latest_state_file.write_bytes(latest_state_file.read_bytes()[:-9])
    assert names(table.read()) == "a"
    assert [table.append(rows(c=0), write_id) for write_id in ("load.1", "load.2")] == [
        0,
        1,
    ]
    assert names(table.read()) == "ac"


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows(a=0))
    snapshot_df = table.read()
    table.replace(rows(b=0))
    assert (names(snapshot_df), names(table.read())) == ("a", "b")


def test_partitions_are_read_and_replaced_independently(table, rows):
    table.append(rows(a=0, b=1, c=2, d=None))
    table.append(rows(e=0))
    assert names(table.read([MONDAY, UNDATED_PARTITION])) == "ade"
    assert all("2024-03-26" in path for path in table.read([TUESDAY]).inputFiles())
    table.replace_partitions(rows(f=0), [MONDAY, TUESDAY])
    table.append(rows(g=1))
    assert names(table.read()) == "cdfg"
    assert names(table.read(excluding=[MONDAY])) == "cdg"


def test_read_uses_partition_pruning(table, rows):
    table.append(rows(a=0, b=1))
    for monday_df in (
        table.read([MONDAY]),
        table.read(labelled=True).where(f"pickup_date = '{MONDAY}'"),
    ):
        assert names(monday_df) == "a"
        assert re.search(
            rf"PartitionFilters: \[[^\]]*pickup_date#\d+ = {MONDAY}",
            get_executed_plan(monday_df),
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    pickup_expr = "IF(id % 1000 = 0, timestamp_ntz'2024-03-26', timestamp_ntz'2024-03-25') AS pickup_datetime"
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        table.append(
            spark.range(0, 80_000, numPartitions=8).selectExpr(
                "id AS name", pickup_expr
            )
        )
    assert len(table.read([MONDAY]).inputFiles()) >= 4
    assert len(table.read([TUESDAY]).inputFiles()) == 1


def test_flat_write_creates_one_file_and_supports_partition_overwrite(table, rows):
    table.replace(rows(a=0, b=1, c=2).coalesce(1), flat=True)
    assert len(table.read().inputFiles()) == 1
    table.replace_partitions(rows(d=1), [TUESDAY])
    assert (names(table.read()), names(table.read([MONDAY]))) == ("acd", "a")
    assert table.unused_writes() == []


def test_only_writes_without_active_segments_are_unused(table, rows):
    table.append(rows(a=1))
    [initial_segment] = table.pieces()
    table.replace(rows(b=0, c=1))
    table.append(rows(d=0))
    monday_segment = table.pieces()[-1]
    table.replace_partitions(rows(e=0), [MONDAY])
    assert {path.rsplit("=", 1)[1] for path in table.unused_writes()} == {
        initial_segment.write,
        monday_segment.write,
    }
    assert names(table.read()) == "ce"


def test_overwrites_supersede_external_files_without_modifying_them(
    table, rows, tmp_path
):
    external_file = tmp_path / "export.parquet"
    table.adopt(write_file(external_file, SCHEMA, make_records(a=0, b=1, c=None)))
    original_bytes = external_file.read_bytes()
    table.append(rows(d=1))
    table.replace_partitions(rows(e=0), [MONDAY])
    assert names(table.read()) == "bcde"
    assert names(table.read([MONDAY, TUESDAY])) == "bde"
    assert names(table.read([])) == ""
    assert names(table.read(excluding=[TUESDAY])) == "ce"
    table.replace(rows(f=0))
    assert names(table.read()) == "f"
    assert external_file.read_bytes() == original_bytes
