"""Helpers for aliasing, sorting and matching columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    map_from_arrays,
    row_number,
    try_divide,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def all_not_null(*col_names: str) -> Column:
    """Check that all of the given columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in col_names))


def nulls_last(col_names: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(name) for name in col_names]


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition in mapping order, or ``default`` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def map_literal_values(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the value in a small literal map, returning null if the key is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), value
    )


def row_number_by(*order_by: ColumnOrName, within: Iterable[str] = ()) -> Column:
    """Number rows from 1. Each window partition runs in one task, so use only on aggregated or limited data."""
    return (
        row_number().over(Window.partitionBy(*within).orderBy(*order_by)).alias("place")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(100.0 * as_column(numerator), denominator)


def share_of_total(count_col: str, within: Iterable[str] = ()) -> Column:
    """Return each aggregated row's count as a percentage of its window partition's total."""
    return percent(count_col, F.sum(count_col).over(Window.partitionBy(*within))).alias(
        "share_pct"
    )


def relative_volume(count_col: str, scale: int) -> Column:
    """Normalize each aggregated row's count so that the maximum count equals ``scale``."""
    return scale * col(count_col) / F.max(count_col).over(Window.partitionBy())
