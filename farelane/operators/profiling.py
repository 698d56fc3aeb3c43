"""Exploratory data profiling. Each profile takes a single scan, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
)

from farelane.functions import measures
from farelane.functions.columns import row_number_by
from farelane.functions.numbers import exact_mean, exact_sum, nan_to_null, or_zero
from farelane.operators.adapters import union_by_name
from farelane.schemas import quote_identifier

NUMERIC_FIELDS = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "passenger_count",
    "trip_duration_seconds",
)
CATEGORY_FIELDS = ("pickup_borough", "payment_type")


def _aggregate_to_rows(rows: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    return rows.agg(array(*aggregates).alias("profiles")).select(inline("profiles"))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, name, data type and count of values that are neither null nor NaN."""

    def build_profile(position: int, name: str, dtype: str) -> Column:
        column = col(quote_identifier(name))
        return struct(
            lit(position).alias("place"),
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count(
                nan_to_null(column) if dtype in ("double", "float") else column
            ).alias("non_null"),
            count("*").alias("total_rows"),
        )

    return _aggregate_to_rows(
        rows,
        [
            build_profile(position, *column)
            for position, column in enumerate(rows.dtypes, start=1)
        ],
    )


def build_numeric_aggregates(fields: Sequence[str] = NUMERIC_FIELDS) -> list[Column]:
    """Build one aggregate struct per field with its minimum, maximum and mean. The mean is rounded to two decimals."""
    return [
        struct(
            lit(field).alias("field_name"),
            F.min(nan_to_null(field)).alias("min_value"),
            F.max(nan_to_null(field)).alias("max_value"),
            F.round(exact_mean(field), 2).alias("avg_value"),
        )
        for field in fields
    ]


def numeric_profile(
    trips: DataFrame, fields: Sequence[str] = NUMERIC_FIELDS
) -> DataFrame:
    """Return one row per field with the statistics from ``build_numeric_aggregates``."""
    return _aggregate_to_rows(trips, build_numeric_aggregates(fields))


def value_counts(
    trips: DataFrame, columns: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Count trips per raw (unnormalized) value of each categorical column, ranked by descending frequency."""
    return rank_column_values(
        group_by_column_values(trips, columns).agg(measures.trips())
    )


def group_by_column_values(
    trips: DataFrame, columns: Sequence[str | None] = CATEGORY_FIELDS
) -> GroupedData:
    """Unpivot ``columns`` and group by ``column_name`` and ``column_value``. A None entry adds a grand total group."""
    pairs = (struct(lit(name), col(name) if name else lit(None)) for name in columns)
    pairs = (
        pair.cast("struct<column_name: string, column_value: string>") for pair in pairs
    )
    return trips.select("*", inline(array(*pairs))).groupBy(
        "column_name", "column_value"
    )


def rank_column_values(counts: DataFrame) -> DataFrame:
    """Rank the values of each column by descending ``trips``."""
    rank = row_number_by(
        desc("trips"), asc_nulls_last("column_value"), within=["column_name"]
    )
    return counts.select("column_name", "column_value", "trips", rank)


def file_row_counts(rows: DataFrame) -> DataFrame:
    """Count rows per ``source_file`` and add a total row, which is present even for empty input."""
    file_counts = rows.groupBy("source_file").count()
    stacked_counts = file_counts.selectExpr(
        "stack(2, source_file, false, NULL, true) AS (source_file, is_total)", "count"
    )
    all_counts = union_by_name(
        [stacked_counts, rows.sparkSession.sql("SELECT true AS is_total, 0L AS count")]
    )
    return all_counts.groupBy("source_file", "is_total").agg(
        F.sum("count").alias("row_count")
    )


def compute_quick_stats(trips: DataFrame) -> DataFrame:
    """Summarize raw trips in one row. Unlike in the reports, ``avg_fare`` is the mean metered fare."""
    return trips.agg(
        measures.trips().alias("total_records"),
        measures.first_pickup_time().alias("first_pickup"),
        measures.last_pickup_time().alias("last_pickup"),
        exact_mean("fare_amount").alias("avg_fare"),
        measures.avg_distance(),
        measures.avg_tip(),
        or_zero(exact_sum("total_amount")).alias("total_revenue"),
    )
