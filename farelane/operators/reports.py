"""Revenue, demand and payment reports.

Each report is one scan with partial aggregation, so a hot borough, hour or payment code shuffles one row per task.
Ranks and shares are computed over the small aggregated result. Metrics are unrounded, and null when there are
no input values; ``format_for_display`` prepares them for a dashboard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    floor,
    hour,
    when,
)

from farelane.functions import measures
from farelane.functions.columns import (
    all_not_null,
    first_matching_label,
    nulls_last,
    percent,
    row_number_by,
    relative_volume,
    share_of_total,
)
from farelane.functions.labels import (
    AIRPORT_ZONES,
    CARD,
    CASH,
    PAYMENT_NAMES,
    or_unknown,
    payment_name,
)
from farelane.functions.numbers import (
    exact_mean,
    round_for_display,
    replace_nan_with_null,
)
from farelane.functions.times import hour_from_text
from farelane.operators.cleaning import with_pickup_period, drop_null_pickup_times


def format_for_display(report: DataFrame) -> DataFrame:
    """Round a report's double columns to two decimals and replace missing values with 0."""
    return report.withColumns(
        {
            name: round_for_display(name)
            for name, dtype in report.dtypes
            if dtype == "double"
        }
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Prepend the rank column ``place``. With a ``limit``, each task emits only its local top rows."""
    top_rows = df if limit is None else df.orderBy(*order_by).limit(limit)
    return top_rows.select(row_number_by(*order_by), "*")


def _aggregate_by_hour_of_day(trips: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        drop_null_pickup_times(trips)
        .groupBy(hour("pickup_datetime").alias("hour"))
        .agg(*aggregates)
    )


def compute_summary_stats(trips: DataFrame) -> DataFrame:
    """Return one row with trip count, revenue, mean distance and fare, and the first and last pickup times."""
    return trips.agg(
        measures.trips(),
        measures.revenue(),
        measures.avg_distance(),
        measures.avg_fare(),
        measures.first_pickup_time(),
        measures.last_pickup_time(),
    )


def kpi_summary(trips: DataFrame) -> DataFrame:
    """Return one row with trip count, revenue, and mean distance, fare and tip."""
    return trips.agg(
        measures.trips(),
        measures.revenue(),
        measures.avg_distance(),
        measures.avg_fare(),
        measures.avg_tip(),
    )


def hourly_pattern(trips: DataFrame) -> DataFrame:
    """Compute trip count, revenue and mean fare for each hour of the day that has a pickup."""
    return _aggregate_by_hour_of_day(
        trips, measures.trips(), measures.revenue(), measures.avg_fare()
    )


def with_bar_lengths(counts: DataFrame, width: int = 20) -> DataFrame:
    """Add ``bar``, each row's bar chart length, scaled so that the longest bar is ``width``."""
    return counts.withColumn("bar", floor(relative_volume("trips", width)).cast("int"))


def count_hourly_trips_from_text(
    trips: DataFrame, trips_per_mark: int = 100
) -> DataFrame:
    """Count trips by hour of day from string timestamps, with one ``bar`` mark per ``trips_per_mark`` trips."""
    return (
        trips.groupBy(hour_from_text("pickup_datetime").alias("hour"))
        .agg(measures.trips())
        .where(all_not_null("hour"))
        .withColumn("bar", floor(col("trips") / trips_per_mark))
    )


def peak_hours(trips: DataFrame, peaks: int = 5) -> DataFrame:
    """Rank the hours of the day by trip count, flagging the top ``peaks`` hours and the quietest hour."""
    return (
        _aggregate_by_hour_of_day(trips, measures.trips())
        .select("hour", row_number_by(desc("trips"), "hour"), "trips")
        .withColumn("volume_pct", relative_volume("trips", 100))
        .withColumn("is_peak", col("place") <= peaks)
        .withColumn(
            "is_quietest", col("place") == F.max("place").over(Window.partitionBy())
        )
    )


def revenue_timeseries(trips: DataFrame) -> DataFrame:
    """Compute trip count and revenue for each calendar hour that has a pickup."""
    return (
        with_pickup_period(trips, "time", "1 hour")
        .groupBy("time")
        .agg(measures.trips(), measures.revenue())
    )


def rank_boroughs_by_revenue(
    boroughs: DataFrame, limit: int | None = None
) -> DataFrame:
    """Rank per-borough aggregates by revenue. A null borough is labeled ``Unknown`` only after ranking."""
    order_by = [desc_nulls_last("revenue"), asc_nulls_last("borough")]
    return with_rank(boroughs, order_by, limit).withColumn(
        "borough", or_unknown("borough")
    )


def borough_stats(trips: DataFrame) -> DataFrame:
    """Return display-formatted trip count, revenue and mean distance per raw borough value, ranked by revenue."""
    boroughs = trips.groupBy("borough").agg(
        measures.trips(), measures.revenue(), measures.avg_distance()
    )
    return rank_boroughs_by_revenue(format_for_display(boroughs))


def top_boroughs(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top boroughs by revenue, with their mean distance and tip percentage."""
    aggregates = (
        measures.trips(),
        measures.revenue(),
        measures.avg_distance(),
        measures.avg_tip_pct(),
    )
    return rank_boroughs_by_revenue(trips.groupBy("borough").agg(*aggregates), limit)


def payment_breakdown(trips: DataFrame) -> DataFrame:
    """Rank payment codes by trip count, with their revenue and mean tip. Several codes can map to ``Unknown``."""
    payment_stats = trips.groupBy("payment_type").agg(
        payment_name("payment_type").alias("payment_method"),
        measures.trips(),
        measures.revenue(),
        measures.avg_tip(),
    )
    return with_rank(payment_stats, [desc("trips"), asc_nulls_last("payment_type")])


def compute_payment_totals(trips: DataFrame) -> DataFrame:
    """Compute trip count and revenue per payment code, ranked by trip count, with the code as a string."""
    code = or_unknown("payment_type").alias("payment_type")
    return payment_breakdown(trips).select("place", code, "trips", "revenue")


def payment_shares(trips: DataFrame) -> DataFrame:
    """Compute the share of all trips paid by card, cash and other methods."""
    group_conditions = {
        PAYMENT_NAMES[code]: col("payment_type") == code for code in (CARD, CASH)
    }
    return (
        trips.groupBy(
            first_matching_label(group_conditions, "Other").alias("payment_group")
        )
        .agg(measures.trips(), measures.revenue())
        .select("*", share_of_total("trips"))
    )


def top_pickup_zones(trips: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top zones by pickup count, with their shares of all trips."""
    zone_counts = trips.groupBy(col("pickup_location_id").alias("zone_id")).agg(
        measures.trips()
    )
    return with_rank(
        zone_counts.select("*", share_of_total("trips")),
        [desc("trips"), asc_nulls_last("zone_id")],
        limit,
    )


def segment_kpis(
    trips: DataFrame, airports: Sequence[int] = AIRPORT_ZONES
) -> DataFrame:
    """Return one row with the airport share of pickups and the mean card tip. Only card tips are recorded."""
    airport_trips = count_if(col("pickup_location_id").isin(*airports))
    is_card_payment = col("payment_type") == CARD
    return trips.agg(
        measures.trips().alias("total_trips"),
        airport_trips.alias("airport_trips"),
        count_if(is_card_payment).alias("card_trips"),
        percent(airport_trips, count("*")).alias("airport_share_pct"),
        exact_mean(when(is_card_payment, col("tip_amount"))).alias("avg_card_tip"),
    )


def recent_trips(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently ingested trips. Many rows share an ingestion time, so the output columns break ties."""
    output_columns = [
        "trip_id",
        "pickup_datetime",
        "borough",
        "trip_distance",
        "total_amount",
        "payment_type",
    ]
    order_by = [desc_nulls_last("ingestion_time"), *nulls_last(output_columns)]
    return with_rank(
        replace_nan_with_null(trips.select("ingestion_time", *output_columns)),
        order_by,
        limit,
    ).drop("ingestion_time")
