"""Interval overlap and sessionization operators that use running aggregates instead of range joins."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from farelane.functions import measures
from farelane.functions.numbers import to_cents, or_zero
from farelane.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    date_of,
    epoch_micros,
    from_epoch_micros,
)
from farelane.operators.adapters import union_by_name
from farelane.operators.demand import filter_valid_pickups
from farelane.operators.joins import join_null_safe
from farelane.operators.quantiles import compute_exact_quantiles, build_histogram
from farelane.operators.routes import filter_trips_with_route
from farelane.operators.running import with_running_totals
from farelane.operators.trip_versions import parse_messages_with_ids
from farelane.schemas import MESSAGE_POSITION_COLUMNS, TOPIC_MESSAGE_SCHEMA, Schema

SESSION_GAP = timedelta(minutes=10)
REFUND_WINDOW = timedelta(hours=2)

REFUND_SCHEMA: Schema = {
    **{
        name: TOPIC_MESSAGE_SCHEMA[name]
        for name in (*MESSAGE_POSITION_COLUMNS, "msg_timestamp")
    },
    "trip_id": "string",
    "refund_amount": "double",
    "candidates": "bigint",
    "charged_at": "timestamp_ntz",
}

_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _floor_to_step(micros: Column, step: int) -> Column:
    """Round down to a multiple of ``step``."""
    return micros - pmod(micros, step)


def _compute_concurrency_deltas(trips: DataFrame, max_duration: timedelta) -> DataFrame:
    """Split trips at hour boundaries and aggregate the segments' start and end events.

    Returns the segments started (``begun``) and the net ``change`` per ``hour`` and microsecond offset ``at``.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    overlapping_hours = sequence(
        _floor_to_step(start, MICROS_PER_HOUR), end - 1, lit(MICROS_PER_HOUR)
    )
    boundary_events = array(
        struct(greatest(start - hour, lit(0)).alias("at"), lit(1).alias("change")),
        struct(
            least(end - hour, lit(MICROS_PER_HOUR)).alias("at"), lit(-1).alias("change")
        ),
    )
    return (
        trips.where((pickup < dropoff) & (dropoff - pickup <= lit(max_duration)))
        .select(epoch_micros(pickup).alias("start"), epoch_micros(dropoff).alias("end"))
        .withColumn("hour", explode(overlapping_hours))
        .select("hour", inline(boundary_events))
        .groupBy("hour", "at")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("begun")
        )
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge each group's consecutive spans into one, with its net ``change``, ``peak`` and first peak offset ``at``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earliest_peak = F.min(struct((-col("peak")).alias("depth"), "at"))
    sums = (F.sum(name).alias(name) for name in ("change", "begun", "busy_micros"))
    return (
        spans.withColumn(
            "peak", or_zero(F.sum("change").over(preceding_window)) + col("peak")
        )
        .groupBy(*keys)
        .agg(
            *sums,
            (-earliest_peak["depth"]).alias("peak"),
            earliest_peak["at"].alias("at"),
        )
    )


def compute_active_trips(
    trips: DataFrame, max_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute active trips, peak concurrency, peak time and total trip seconds per calendar hour.

    A sweep line adds one at each trip's start and subtracts one at its end. The running count is computed within
    each minute and then across minute totals, so no task sorts an entire busy hour. Trips with a non-positive
    duration or one above ``max_duration`` are treated as clock errors and excluded.
    """
    offset = col("at")
    deltas = _compute_concurrency_deltas(trips, max_duration).withColumns(
        {
            "minute": _floor_to_step(offset, _MICROS_PER_MINUTE),
            "peak": col("change"),
            # Sums to the total duration: sum(end offsets) - sum(start offsets).
            "busy_micros": -col("change").cast("double") * offset,
        }
    )
    return _merge_spans(_merge_spans(deltas, "hour", "minute"), "hour").select(
        from_epoch_micros("hour").alias("hour_start"),
        col("begun").alias("trips_under_way"),
        col("peak").alias("peak_trips"),
        from_epoch_micros(col("hour") + offset).alias("peak_time"),
        (col("busy_micros") / MICROS_PER_SECOND).alias("busy_seconds"),
    )


def build_partial_sessions(trips: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each zone's pickups into time buckets of width ``gap``, which cannot contain a session break.

    A zone has at most 144 ten-minute buckets a day regardless of volume, which bounds the ``merge_sessions`` input.
    """
    bucket = _floor_to_step(epoch_micros("pickup_datetime"), _to_micros(gap)).alias(
        "slot"
    )
    return (
        filter_valid_pickups(trips)
        .groupBy(col("pickup_location_id").alias("zone_id"), bucket)
        .agg(
            measures.first_pickup_time().alias("first_pickup"),
            measures.last_pickup_time().alias("last_pickup"),
            measures.trips(),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, gap: timedelta = SESSION_GAP, *, within_days: bool = False
) -> DataFrame:
    """Merge each zone's partial or complete sessions that overlap or are at most ``gap`` apart.

    With ``within_days``, only sessions that start on the same date are merged, so dates stay independent.
    """
    keys = ["zone_id", "first_date"] if within_days else ["zone_id"]
    window = Window.partitionBy(*keys).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn("first_date", date_of("first_pickup"))
        .withColumn("follows_gap", col("first_pickup") > previous_end + lit(gap))
        .withColumn("spell", count_if("follows_gap").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
        )
        .drop("first_date", "spell")
    )


def extract_payments(messages: DataFrame) -> DataFrame:
    """Extract charges and refunds: messages with a trip id and a non-zero amount."""
    payments = parse_messages_with_ids(messages, {"total_amount": "double"}).where(
        col("total_amount") != 0
    )
    return payments.select(
        *MESSAGE_POSITION_COLUMNS, "msg_timestamp", "trip_id", "total_amount"
    )


def find_related_payments(
    payments: DataFrame, new_payments: DataFrame, window: timedelta = REFUND_WINDOW
) -> DataFrame:
    """Return payments matching a new payment's trip and absolute amount, in the same or an adjacent time bucket.

    Buckets are one ``window`` wide, so the result includes every affected refund and its candidate charges.
    """
    key_exprs = {
        "cents": to_cents(F.abs("total_amount")),
        "slot": _floor_to_step(epoch_micros("msg_timestamp"), _to_micros(window)),
    }
    nearby_buckets = explode(
        array(*(col("slot") + offset * _to_micros(window) for offset in (-1, 0, 1)))
    )
    affected_keys = (
        new_payments.withColumns(key_exprs)
        .select("trip_id", "cents", nearby_buckets.alias("slot"))
        .distinct()
    )
    return join_null_safe(
        payments.withColumns(key_exprs),
        affected_keys,
        affected_keys.columns,
        "left_semi",
    ).drop(*key_exprs)


def count_refund_candidates(
    payments: DataFrame, window: timedelta = REFUND_WINDOW
) -> DataFrame:
    """Count, for each refund, the charges with the same trip and amount sent in the preceding ``window``.

    Each charge increments a running count when sent and decrements it one window later. Refunds look up that
    count instead of being joined to charges, so a heavily duplicated trip costs no more than as many distinct trips.
    """
    keys = ["trip_id", "cents"]
    event_time = col("at")
    amount = col("total_amount")
    keyed_payments = payments.withColumns(
        {"cents": to_cents(F.abs(amount)), "at": epoch_micros("msg_timestamp")}
    )
    refunds = keyed_payments.where(amount < 0)
    charges = join_null_safe(
        keyed_payments.where(amount > 0),
        refunds.select(*keys).distinct(),
        keys,
        "left_semi",
    )

    boundary_events = array(
        struct(
            event_time.alias("at"),
            lit(1).alias("change"),
            event_time.alias("opened_at"),
        ),
        struct(
            (event_time + _to_micros(window) + 1).alias("at"),
            lit(-1).alias("change"),
            event_time.alias("opened_at"),
        ),
    )
    events = union_by_name(
        [charges.select(*keys, inline(boundary_events)), refunds.select(*keys, "at")]
    )
    agg_funcs = {"change": F.sum, "opened_at": F.max}
    deltas = events.groupBy(*keys, "at").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    open_charges = with_running_totals(
        deltas, keys, "at", _MICROS_PER_MINUTE, agg_funcs
    ).select(
        *keys,
        "at",
        or_zero("running_change").alias("candidates"),
        col("running_opened_at").alias("latest"),
    )
    return join_null_safe(refunds, open_charges, [*keys, "at"]).select(
        *MESSAGE_POSITION_COLUMNS,
        "msg_timestamp",
        "trip_id",
        F.abs(amount).alias("refund_amount"),
        "candidates",
        when(col("candidates") > 0, from_epoch_micros("latest")).alias("charged_at"),
    )


def compute_next_pickup_waits(trips: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile wait for the zone's next pickup, per dropoff zone and hour of day.

    The next pickup is a running minimum in reverse time order, which avoids joining dropoffs to pickups and lets
    a busy zone be partitioned by hour. ``followed`` counts the dropoffs that have a later pickup.
    """
    valid_trips = filter_trips_with_route(trips).where(
        col("dropoff_datetime") > col("pickup_datetime")
    )
    valid_trips = valid_trips.withColumns(
        {
            endpoint: epoch_micros(f"{endpoint}_datetime")
            for endpoint in ("pickup", "dropoff")
        }
    )
    # Shift dropoffs one microsecond later so that a simultaneous pickup does not count as the next one.
    events = valid_trips.selectExpr(
        "stack(2, pickup_location_id, -pickup, pickup, NULL, dropoff_location_id, -dropoff - 1, NULL, dropoff)"
        " AS (zone_id, backwards, pickup, dropoff)"
    )
    dropoffs = with_running_totals(
        events, ["zone_id"], "backwards", MICROS_PER_HOUR, {"pickup": F.min}
    )
    dropoffs = dropoffs.where(isnotnull("dropoff")).withColumn(
        "hour", F.hour(from_epoch_micros("dropoff"))
    )
    wait_histogram = build_histogram(
        dropoffs,
        ["zone_id", "hour"],
        expr(f"(running_pickup - dropoff) div {MICROS_PER_SECOND}"),
    )
    quantiles = compute_exact_quantiles(
        wait_histogram,
        ["zone_id", "hour"],
        {"median_wait_seconds": 50, "p90_wait_seconds": 90},
    )
    return quantiles.withColumnsRenamed(
        {"trips": "dropoffs", "ranked_trips": "followed"}
    )
