"""Audits for reporting discrepancies: fees, ID collisions, refunds, batch vs. stream, ingestion lag and outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    isnull,
    least,
    lower,
    regexp_replace,
    row_number,
    substring,
    try_divide,
    when,
)

from farelane.functions import measures
from farelane.functions.columns import (
    all_not_null,
    first_matching_label,
    percent,
    share_of_total,
)
from farelane.functions.labels import UNKNOWN, trip_id
from farelane.functions.numbers import (
    to_cents,
    exact_sum,
    nan_to_null,
    or_zero,
    rounded_cents,
    replace_nan_with_null,
)
from farelane.functions.times import date_of, whole_seconds_between
from farelane.operators.adapters import union_by_name
from farelane.operators.cleaning import clean_trips, is_clean, drop_null_pickup_times
from farelane.operators.decoding import parse_json_objects
from farelane.operators.encoding import slim_messages
from farelane.operators.places import join_zone_attributes
from farelane.operators.quality_rules import TOTAL_TOLERANCE_CENTS
from farelane.operators.quantiles import compute_exact_quantiles, build_histogram
from farelane.schemas import (
    BASIC_CHARGE_COLUMNS,
    FEE_COLUMNS,
    METER_TRIP_SCHEMA,
    ROUTE_COLUMNS,
)


def total_amount_reconciliation(trips: DataFrame) -> DataFrame:
    """Count trips per file and vendor by whether the total matches basic charges, charges plus fees, or neither.

    ``gap_amount`` is the sum of absolute differences for ``unexplained`` totals, in dollars.
    """
    basic_cents = sum(rounded_cents(charge) for charge in BASIC_CHARGE_COLUMNS)
    fee_cents = sum(or_zero(nan_to_null(rounded_cents(fee))) for fee in FEE_COLUMNS)
    diffs = trips.withColumn(
        "basic_gap", nan_to_null(rounded_cents("total_amount") - basic_cents)
    )
    diffs = diffs.withColumn("full_gap", F.abs(col("basic_gap") - fee_cents))
    outcome_conditions = {
        "incomplete": isnull("basic_gap"),
        "matches_basic": F.abs("basic_gap") <= TOTAL_TOLERANCE_CENTS,
        "matches_with_fees": col("full_gap") <= TOTAL_TOLERANCE_CENTS,
    }
    gap_amount = when(col("outcome") == "unexplained", F.sum("full_gap") / 100)
    return (
        diffs.withColumn(
            "outcome", first_matching_label(outcome_conditions, "unexplained")
        )
        .groupBy("source_file", "vendor_id", "outcome")
        .agg(measures.trips(), gap_amount.alias("gap_amount"))
    )


def trip_id_collisions(trips: DataFrame) -> DataFrame:
    """Return duplicated trip IDs with their total row, distinct row and distinct trip counts.

    Three aggregations narrow the grouping key from the full row to the ID. Each uses map-side partial
    aggregation, so neither heavily duplicated rows nor a hot key can overload a single task.
    """
    id_columns = ["vendor_id", "pickup_datetime", "pickup_location_id"]
    row_count = F.sum("row_count").alias("row_count")
    return (
        replace_nan_with_null(trips.where(all_not_null(*id_columns)))
        .groupBy(*METER_TRIP_SCHEMA)
        .agg(count("*").alias("row_count"))
        .groupBy(*id_columns, "dropoff_datetime", "dropoff_location_id")
        .agg(row_count, count("*").alias("distinct_rows"))
        .groupBy(*id_columns)
        .agg(
            row_count,
            F.sum("distinct_rows").alias("distinct_rows"),
            count("*").alias("distinct_trips"),
        )
        .where(col("row_count") > 1)
        .select(
            trip_id().alias("trip_id"), "row_count", "distinct_rows", "distinct_trips"
        )
    )


def refund_matching(trips: DataFrame) -> DataFrame:
    """Match refunds to charges for the same trip and amount by comparing counts instead of pairing rows."""
    total = col("total_amount")
    trip_keys = ["vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS]
    return (
        trips.where(nan_to_null(total) != 0)
        .groupBy(*trip_keys, to_cents(F.abs(total)).alias("amount_cents"))
        .agg(count_if(total > 0).alias("charges"), count_if(total < 0).alias("refunds"))
        .where(col("refunds") > 0)
        .withColumn("matched", least("charges", "refunds"))
        .withColumn("unmatched_refunds", col("refunds") - col("matched"))
    )


def batch_stream_reconciliation(trips: DataFrame) -> DataFrame:
    """Compare trip counts and revenue between the batch and streaming paths for each pickup date.

    The batch path keeps clean trips; the streaming path keeps publishable trips without cleaning them.
    Streaming metrics are read back from encoded messages, so an encoding bug would show up as a discrepancy.
    """
    messages = slim_messages(
        trips.withColumn("also_in_batch", is_clean().eqNullSafe(True)), keyed=False
    )
    decoded = parse_json_objects(
        messages, {"pickup_datetime": "timestamp_ntz", "total_amount": "double"}
    )
    trip_date = date_of("pickup_datetime").alias("trip_date")
    stream_totals = decoded.groupBy(trip_date).agg(
        count_if("also_in_batch").alias("in_both"),
        count_if(~col("also_in_batch")).alias("stream_only"),
        measures.revenue().alias("stream_revenue"),
    )
    batch_totals = (
        clean_trips(trips).groupBy(trip_date).agg(measures.trips(), measures.revenue())
    )
    in_both = or_zero(F.sum("in_both"))
    return (
        union_by_name([batch_totals, stream_totals])
        .groupBy("trip_date")
        .agg(
            in_both.alias("in_both"),
            (or_zero(F.sum("trips")) - in_both).alias("batch_only"),
            or_zero(F.sum("stream_only")).alias("stream_only"),
            or_zero(exact_sum("revenue")).alias("batch_revenue"),
            or_zero(exact_sum("stream_revenue")).alias("stream_revenue"),
        )
    )


def ingestion_lag(trips: DataFrame) -> DataFrame:
    """Compute the p50, p95 and maximum lag from dropoff to ingestion per ingestion date and vendor.

    Trips ingested before dropoff indicate clock skew; they count as ``early_trips`` and are excluded from the lag.
    """
    keys = ["ingestion_date", "vendor_id"]
    valid_trips = trips.where(all_not_null("dropoff_datetime", "ingestion_time"))
    valid_trips = valid_trips.withColumn("ingestion_date", date_of("ingestion_time"))
    has_valid_lag = col("ingestion_time") >= col("dropoff_datetime")
    lag = when(
        has_valid_lag, whole_seconds_between("dropoff_datetime", "ingestion_time")
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    early_trips = (col("trips") - col("ranked_trips")).alias("early_trips")
    lag_stats = compute_exact_quantiles(
        build_histogram(valid_trips, keys, lag), keys, percentiles
    )
    return lag_stats.select(*keys, "trips", early_trips, *percentiles)


def file_periods(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by file and pickup date, flagging dates that match the month in the file name."""
    month = substring(col("trip_date").cast("string"), 1, 7)
    return (
        trips.groupBy("source_file", date_of("pickup_datetime").alias("trip_date"))
        .agg(measures.trips(), measures.revenue())
        .withColumn("in_period", col("source_file").contains(month).eqNullSafe(True))
    )


def vendor_outages(
    trips: DataFrame, min_missing_pct: float = 50, min_missing: int = 3
) -> DataFrame:
    """Find runs of consecutive pickup dates on which a vendor's missing totals reach both thresholds.

    The quality gate's overall score masks these days, even though their revenue reports are wrong.
    ``est_lost_revenue`` imputes each missing total with the mean of all the vendor's known totals.
    """
    vendor_window = Window.partitionBy("vendor_id")
    null_count = col("missing_totals")
    avg_total = try_divide(
        F.sum("revenue").over(vendor_window),
        F.sum(col("trips") - null_count).over(vendor_window),
    )
    # Gaps and islands: date minus row number is constant across consecutive outage days.
    run_id = date_sub(
        "trip_date", row_number().over(vendor_window.orderBy("trip_date"))
    )
    return (
        drop_null_pickup_times(trips)
        .groupBy("vendor_id", date_of("pickup_datetime").alias("trip_date"))
        .agg(
            measures.trips(),
            measures.revenue(),
            count_if(nan_to_null("total_amount").isNull()).alias("missing_totals"),
        )
        .withColumn("est_lost_revenue", null_count * avg_total)
        .where(
            (null_count >= min_missing)
            & (percent(null_count, "trips") >= min_missing_pct)
        )
        .withColumn("run", run_id)
        .groupBy("vendor_id", "run")
        .agg(
            F.min("trip_date").alias("first_date"),
            F.max("trip_date").alias("last_date"),
            *(
                F.sum(name).alias(name)
                for name in ("trips", "missing_totals", "est_lost_revenue")
            ),
        )
        .drop("run")
    )


def borough_label_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Validate ``borough`` against the pickup zone and aggregate trips and revenue by zone borough and finding.

    Reports group by this label, so trips are misattributed when it is ``misspelled`` (case or whitespace),
    ``missing`` or ``wrong`` rather than ``correct``. Trips with no borough in the zone lookup are ``unverifiable``.
    """

    def normalize_label(name: str) -> Column:
        return lower(regexp_replace(name, r"(?U)\s", ""))

    finding_conditions = {
        "unverifiable": isnull("zone_borough"),
        "correct": col("borough") == col("zone_borough"),
        "misspelled": normalize_label("borough") == normalize_label("zone_borough"),
        "missing": isnull("borough")
        | normalize_label("borough").isin("", UNKNOWN.lower()),
    }
    label_totals = trips.groupBy("pickup_location_id", "borough").agg(
        measures.trips(), measures.revenue()
    )
    return (
        join_zone_attributes(
            label_totals, zones, "pickup_location_id", zone_borough="borough"
        )
        .groupBy(
            "zone_borough",
            first_matching_label(finding_conditions, "wrong").alias("finding"),
        )
        .agg(F.sum("trips").alias("trips"), exact_sum("revenue").alias("revenue"))
        .select("*", share_of_total("trips", within=["zone_borough"]))
    )
