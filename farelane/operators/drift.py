"""Detection of distribution drift between consecutive monthly files, which row-level checks cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    nullif,
    sqrt,
    struct,
    when,
)

from farelane.functions.numbers import or_zero
from farelane.functions.times import trip_seconds
from farelane.operators.profiling import NUMERIC_FIELDS
from farelane.operators.quantiles import build_histogram
from farelane.workspace import materialize

# Kolmogorov-Smirnov coefficient at the 1% significance level.
_KS_CRITICAL_VALUE = 1.63


def compute_distribution_shift(
    trips: DataFrame, critical_value: float = _KS_CRITICAL_VALUE
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic per measure for each pair of consecutive files.

    ``max_gap`` is the largest difference between the two empirical CDFs, ``gap_at`` is the lowest value at which
    it occurs, and ``shifted`` indicates whether it is statistically significant. Trips are scanned once to build
    histograms of cents and seconds, and only the histograms are sorted.
    """
    metrics = trips.withColumn("trip_duration_seconds", trip_seconds())
    metrics = metrics.select(
        "source_file", *(col(name).cast("double") for name in NUMERIC_FIELDS)
    )
    unpivoted = metrics.unpivot(
        "source_file", list(NUMERIC_FIELDS), "measure", "amount"
    )
    counts = materialize(
        build_histogram(unpivoted, ["source_file", "measure"], col("amount")),
        "monthly-histograms",
    )

    keys = ["source_file", "measure", "previous_file"]
    files = counts.select("source_file").distinct()
    files = files.withColumn(
        "previous_file", lag("source_file").over(Window.orderBy("source_file"))
    ).dropna()
    exploded_pairs = files.withColumn("file", explode(array(*files.columns)))
    joined = exploded_pairs.join(
        counts.withColumnRenamed("source_file", "file"), "file"
    )

    pair_window = Window.partitionBy(*keys)
    cdf_window = Window.partitionBy(*keys).orderBy("value")
    for name, file_column in (
        ("trips", "source_file"),
        ("previous_trips", "previous_file"),
    ):
        count = F.sum(
            when(
                (col("file") == col(file_column)) & isnotnull("value"), col("frequency")
            )
        )
        joined = joined.withColumns(
            {
                name: or_zero(count.over(pair_window)),
                f"{name}_below": or_zero(count.over(cdf_window)),
            }
        )

    # Compare the CDFs over a common denominator so that floating-point error cannot break ties.
    current_total, previous_total = (
        col(name).cast("decimal(18)") for name in ("trips", "previous_trips")
    )
    gap = F.abs(
        col("trips_below") * previous_total
        - col("previous_trips_below") * current_total
    )
    max_gap = F.min(when(isnotnull("value"), struct((-gap).alias("negated"), "value")))
    denominator = nullif(col("trips").cast("double") * col("previous_trips"), lit(0))
    return (
        joined.groupBy(*keys, "trips", "previous_trips")
        .agg(
            (-max_gap["negated"] / denominator).alias("max_gap"),
            when(denominator > 0, max_gap["value"]).alias("gap_at"),
        )
        .withColumn(
            "shifted",
            col("max_gap")
            > critical_value * sqrt(expr("trips + previous_trips") / denominator),
        )
    )
