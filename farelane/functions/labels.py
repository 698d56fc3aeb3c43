"""Mappings between codes and labels, and the trip id expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    trim,
)

from farelane.functions.columns import ColumnOrName, as_column, map_literal_values
from farelane.functions.times import epoch_seconds

CARD = 1
CASH = 2
UNKNOWN = "Unknown"

# Payment codes and their display names in reports.
PAYMENT_NAMES = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Dispute"}
PAYMENT_NAMES_WITH_UNKNOWN = {**PAYMENT_NAMES, 5: UNKNOWN}

# Vendor and rate codes, and the labels that replace them in records with coordinates.
VENDOR_NAMES = {1: "Brindlewick Meters", 2: "Tarnhollow Cab Systems"}
RATE_NAMES = {
    1: "Standard rate",
    2: "Airport flat",
    3: "Cross river",
    4: "Out of town",
    5: "Negotiated fare",
}
STANDARD_RATE = 1

# The zone ids of the two airports.
AIRPORT_ZONES = (132, 138)


def normalize_label(label: ColumnOrName) -> Column:
    """Trim and lowercase a label for comparison."""
    return lower(trim(label))


def label_to_code(label: ColumnOrName, names_by_code: Mapping[int, str]) -> Column:
    """Map a label to its code, ignoring case and surrounding spaces. Unmapped labels return null."""
    return map_literal_values(
        normalize_label(label),
        {name.lower(): code for code, name in names_by_code.items()},
    )


def or_unknown(value: ColumnOrName) -> Column:
    """Cast the value to a string, replacing null with ``Unknown``."""
    return coalesce(as_column(value).cast("string"), lit(UNKNOWN))


def payment_name(code: ColumnOrName) -> Column:
    """Map a payment code to its name, defaulting to ``Unknown``."""
    return or_unknown(map_literal_values(code, PAYMENT_NAMES))


def payment_name_or_number(
    code: ColumnOrName, names_by_code: Mapping[int, str] = PAYMENT_NAMES_WITH_UNKNOWN
) -> Column:
    """Map a payment code to its name. Unmapped codes are formatted like ``Type 6`` and null becomes ``Unknown``."""
    code = as_column(code)
    return or_unknown(
        coalesce(
            map_literal_values(code, names_by_code),
            concat(lit("Type "), code.cast("string")),
        )
    )


def trip_id() -> Column:
    """Vendor, pickup epoch seconds and pickup zone, like ``2_1704067200.0_186``.

    Two cabs of one vendor can start in the same zone in the same second, so an id is not a key.
    """
    seconds = regexp_replace(
        epoch_seconds("pickup_datetime").cast("string"), "0{1,5}$", ""
    )
    vendor = col("vendor_id").cast("string")
    zone = col("pickup_location_id").cast("string")
    return concat(vendor, lit("_"), seconds, lit("_"), zone)
