"""Histogram-based exact quantiles that avoid collecting a group's rows.

Rows are first counted per group and value, with partial aggregation. The values are whole seconds or cents,
so the histogram stays small regardless of group size, and only the histogram is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, *extra_aggregates: Column
) -> DataFrame:
    """Compute the ``frequency`` of each ``value`` per group, along with any ``extra_aggregates``."""
    return df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("frequency"), *extra_aggregates
    )


def compute_exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    *extra_aggregates: Column,
) -> DataFrame:
    """Aggregate a histogram per group into ``trips``, ``ranked_trips``, the quantiles and any ``extra_aggregates``.

    Null values count as trips but are not ranked. Uses the nearest-rank method: among n non-null values, the
    p-th percentile is the value at ascending position ceil(p * n / 100), or null if n is 0.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    non_null_frequency = when(col("value").isNotNull(), col("frequency")).otherwise(0)
    rank_columns = {
        "last_position": F.sum(non_null_frequency).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        "group_size": F.sum(non_null_frequency).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }

    def quantile(pct: int) -> Column:
        return F.min(
            when(100 * col("last_position") >= pct * col("group_size"), col("value"))
        )

    return (
        histogram.withColumns(rank_columns)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("trips"),
            F.sum(non_null_frequency).alias("ranked_trips"),
            *(quantile(pct).alias(name) for name, pct in percentiles.items()),
            *extra_aggregates,
        )
    )
