"""Tests for every catalog query on generated, edge-case, empty and extreme datasets.

Query planning dominates the runtime on tables this small, so the selected cases run concurrently and
each test reports the result of its own case.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farelane.queries.catalog import all_queries, all_sql
from tests.comparing import assert_matches_sql, get_executed_plan

QUERIES = all_queries()
SQL_STATEMENTS = all_sql()


def matches_its_sql(spark, name: str, folder: str) -> None:
    assert_matches_sql(QUERIES[name](spark, folder), SQL_STATEMENTS[name], folder)


def has_only_its_fixed_rows(spark, name: str, folder: str) -> None:
    expected_row_counts = {"quality_report_document": 1, "sampled_quality_estimate": 6}
    assert len(QUERIES[name](spark, folder).collect()) == expected_row_counts.get(
        name, 0
    )


def runs_without_cross_joins_or_python_per_row(spark, name: str, folder: str) -> None:
    plan = get_executed_plan(QUERIES[name](spark, folder))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


CASES = [
    *(
        (name, matches_its_sql, data)
        for data in ("small_data", "awkward_data", "empty_data")
        for name in SQL_STATEMENTS
    ),
    *(
        (name, has_only_its_fixed_rows, "empty_data")
        for name in QUERIES
        if name not in SQL_STATEMENTS
    ),
    *(
        (name, runs_without_cross_joins_or_python_per_row, "extreme_data")
        for name in QUERIES
    ),
]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, check, data): pool.submit(
            check, spark, name, request.getfixturevalue(data)
        )
        for name, check, data in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case",
    CASES,
    ids=[f"{name}-{check.__name__}-{data}" for name, check, data in CASES],
)
def test_query(outcomes, case):
    outcomes[case].result()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in docs
    ] == []
