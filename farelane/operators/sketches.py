"""Approximate aggregations using bounded-size data sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    nullif,
    struct,
)

from farelane.functions.columns import all_not_null, alias_columns
from farelane.functions.numbers import nan_to_null
from farelane.functions.times import date_of, month_start
from farelane.operators.adapters import union_by_name
from farelane.operators.cleaning import drop_null_pickup_times
from farelane.schemas import ROUTE_COLUMNS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_percentiles(
    trips: DataFrame,
    columns: Sequence[str] = ("total_amount", "trip_distance"),
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate p50, p90 and p99 of each column, per pickup zone and overall, ignoring nulls and NaNs.

    Uses KLL sketches (Karnin, Lang and Liberty, 2016), merging the per-zone sketches for the overall estimates.
    Each estimate is a value from the input. It is exact for groups of up to ``sketch_size`` values. For larger
    groups it is non-deterministic, with a rank error within about 0.04% at the default size.
    """
    measure_structs = [
        struct(lit(name).alias("measure"), nan_to_null(name).alias("value"))
        for name in columns
    ]
    zone_sketches = (
        trips.select("pickup_location_id", inline(array(*measure_structs)))
        .where(all_not_null("value"))
        .groupBy("pickup_location_id", "measure")
        .agg(kll_sketch_agg_double("value", sketch_size).alias("sketch"))
    )
    overall_sketches = zone_sketches.groupBy("measure").agg(
        kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    )
    quantiles = {
        name: kll_sketch_get_quantile_double("sketch", lit(rank))
        for name, rank in _QUANTILES.items()
    }
    trip_count = kll_sketch_get_n_double("sketch").alias("trips")
    sketches = union_by_name(
        [
            zone_sketches.withColumn("scope", lit("zone")),
            overall_sketches.withColumn("scope", lit("all")),
        ]
    )
    return sketches.select(
        "scope", "pickup_location_id", "measure", trip_count, *alias_columns(quantiles)
    )


def build_daily_sketches(trips: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of trip ids and routes for each pickup date.

    At the default size a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    pickup, dropoff = (col(name).cast("string") for name in ROUTE_COLUMNS)
    return (
        drop_null_pickup_times(trips)
        .groupBy(date_of("pickup_datetime").alias("trip_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(nullif("trip_id", lit("")), log2_registers).alias(
                "trip_ids"
            ),
            hll_sketch_agg(concat(pickup, lit(">"), dropoff), log2_registers).alias(
                "routes"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trip ids and routes per day, per month and overall from ``build_daily_sketches`` output."""
    period_starts = {
        "day": col("trip_date"),
        "month": month_start("trip_date"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("trip_ids", "routes")
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("period", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )
