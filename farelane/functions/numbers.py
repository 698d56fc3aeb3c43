"""Fixed-point arithmetic for amounts and distances, which are stored as doubles but represent decimals.

Values are scaled to integer millionths before summing. A double represents these exactly up to a total of nine
billion units, so results are independent of partitioning and row order, offsetting amounts sum to exactly 0,
and rounding ties are exact. Larger totals have ordinary double precision and cannot overflow.
Unlike a cast to DECIMAL, this costs no more than a plain sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    lit,
    nanvl,
    rint,
    signum,
    try_divide,
    when,
)

from farelane.functions.columns import ColumnOrName, as_column

_MILLION = 1e6
_BIGINT_UPPER_BOUND = 2.0**63


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise treat NaN as the largest number."""
    return nanvl(value, lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns({name: nan_to_null(name) for name in float_cols})


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is greater than 0 and not NaN, in a form that allows Parquet predicate pushdown."""
    return (as_column(value) > 0) & ~isnan(value)


def _to_millionths(value: Column) -> Column:
    return rint(value * _MILLION)


def exact_sum(value: ColumnOrName) -> Column:
    """Return the sum, ignoring nulls and NaN, or null if no values remain."""
    return F.sum(_to_millionths(nan_to_null(value))) / _MILLION


def exact_mean(value: ColumnOrName) -> Column:
    """Return the mean, ignoring nulls and NaN, or null if no values remain."""
    number = nan_to_null(value)
    return try_divide(F.sum(_to_millionths(number)), count(number) * _MILLION)


def pooled_mean(sum_col: str, count_col: str) -> Column:
    """Return the overall mean across groups, from each group's ``exact_sum`` and value count."""
    return try_divide(F.sum(_to_millionths(col(sum_col))), F.sum(count_col) * _MILLION)


def rounded_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to whole cents, rounding half away from zero. The result is a double to preserve NaN."""
    amount = as_column(amount)
    return rint((_to_millionths(amount) + signum(amount) / 2) / (_MILLION / 100))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, returning null for NaN."""
    return rounded_cents(nan_to_null(amount)).try_cast("bigint")


def try_cast_integer(value: ColumnOrName, data_type: str = "bigint") -> Column:
    """Cast a double to the given integer type, returning null if it has a fractional part or is out of range."""
    value = as_column(value)
    return when(
        (value == rint(value)) & (value < _BIGINT_UPPER_BOUND),
        value.try_cast(data_type),
    )


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def round_for_display(value: ColumnOrName) -> Column:
    """Round half away from zero to two decimal places for dashboards, replacing null with 0."""
    return F.round(or_zero(value), 2)
