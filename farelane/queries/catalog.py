"""Look up the built-in queries and their equivalent SQL by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from farelane.queries import (
    analytics,
    audits,
    dashboard,
    enrichment,
    exploration,
    learning,
    loading,
    messages,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    dashboard,
    loading,
    messages,
    streams,
    quality,
    exploration,
    audits,
    enrichment,
    analytics,
    learning,
)
_SQL_DIR = files("farelane.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def all_sql() -> dict[str, str]:
    """Return the DuckDB statement for each query that has a SQL equivalent, keyed by query name.

    Statements read from views named after the tables. Each ``{{name}}`` placeholder is expanded to the
    subquery of that name in ``sql/parts``.
    """

    def load_statements(directory) -> dict[str, str]:
        scripts = (
            entry for entry in directory.iterdir() if entry.name.endswith(".sql")
        )
        return {
            script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
            for script in scripts
        }

    subqueries = load_statements(_SQL_DIR / "parts")

    def render_sql(statement: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{render_sql(subqueries[match[1]])})",
            statement,
        )

    return {
        name: render_sql(statement)
        for name, statement in sorted(load_statements(_SQL_DIR).items())
    }
