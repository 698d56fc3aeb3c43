"""Data quality rule definitions for trips."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from farelane.functions.geo import SERVICE_AREA, BoundingBox
from farelane.functions.numbers import or_zero, rounded_cents
from farelane.schemas import BASIC_CHARGE_COLUMNS, COORDINATE_COLUMNS

COMPLETENESS = "completeness"
VALIDITY = "validity"
CONSISTENCY = "consistency"

# Fields checked for completeness in the quality report.
CRITICAL_FIELDS = (
    "trip_id",
    "pickup_datetime",
    "dropoff_datetime",
    *COORDINATE_COLUMNS,
    "fare_amount",
    "total_amount",
)

# Maximum allowed difference between a total and the sum of its parts.
TOTAL_TOLERANCE_CENTS = 10


@dataclass(frozen=True, eq=False)
class Rule:
    """A named quality check. A row fails only if ``violation`` is true, so a null result passes."""

    name: str
    violation: Column
    description: str
    category: str = VALIDITY


def build_completeness_rules(fields: Sequence[str] = CRITICAL_FIELDS) -> list[Rule]:
    """Build a not-null rule per field. Empty strings and NaN pass and are left to other rules."""
    return [
        Rule(field, isnull(field), f"{field} is filled in", COMPLETENESS)
        for field in fields
    ]


def build_fare_range_rule(max_fare: float = 1000) -> Rule:
    """Require a fare from 0 (a free ride) to ``max_fare``, inclusive.

    NaN fails this and the other range rules because Spark orders it above every number.
    """
    violation = ~col("fare_amount").between(0, max_fare)
    return Rule(
        "Fare Amount Range", violation, f"the fare is from 0 to {max_fare} dollars"
    )


def build_distance_range_rule(max_distance: float = 100) -> Rule:
    """Require a positive trip distance of at most ``max_distance`` miles."""
    violation = (col("trip_distance") <= 0) | (col("trip_distance") > max_distance)
    return Rule(
        "Trip Distance Range",
        violation,
        f"the distance is above 0 and at most {max_distance} miles",
    )


def build_passenger_range_rule(max_passengers: int = 6) -> Rule:
    """Require a passenger count from 1 to ``max_passengers``, inclusive."""
    violation = ~col("passenger_count").between(1, max_passengers)
    return Rule(
        "Passenger Count Range",
        violation,
        f"there are 1 to {max_passengers} passengers",
    )


def build_time_order_rule() -> Rule:
    """Require pickup before dropoff. Strings compare lexicographically, which orders ISO timestamps correctly."""
    violation = col("pickup_datetime") >= col("dropoff_datetime")
    return Rule("Datetime Logic", violation, "the pickup comes before the dropoff")


def build_pickup_area_rule(area: BoundingBox = SERVICE_AREA) -> Rule:
    """Require the pickup to be inside ``area``. The dropoff is not checked.

    One out-of-bounds coordinate fails the rule, even if the other is null.
    """
    violation = ~area.holds("pickup_latitude", "pickup_longitude")
    return Rule("GPS Coordinates", violation, "the pickup lies in the service area")


def build_total_consistency_rule(
    parts: Sequence[str] = BASIC_CHARGE_COLUMNS, optional_parts: Sequence[str] = ()
) -> Rule:
    """Require the total to be within ``TOTAL_TOLERANCE_CENTS`` of the sum of its parts.

    Amounts are compared in whole cents so that floating-point error cannot cause a violation.
    Missing optional parts count as 0.
    """
    expected_total = sum(map(col, parts)) + sum(
        or_zero(part) for part in optional_parts
    )
    diff_cents = rounded_cents("total_amount") - rounded_cents(expected_total)
    description = f"the total is within {TOTAL_TOLERANCE_CENTS} cents of {' + '.join((*parts, *optional_parts))}"
    return Rule(
        "Total Amount Calculation",
        F.abs(diff_cents) > TOTAL_TOLERANCE_CENTS,
        description,
        CONSISTENCY,
    )


def build_row_rules() -> list[Rule]:
    """Build the five validity rules and the consistency rule."""
    range_rules = [
        build_fare_range_rule(),
        build_distance_range_rule(),
        build_passenger_range_rule(),
    ]
    return [
        *range_rules,
        build_time_order_rule(),
        build_pickup_area_rule(),
        build_total_consistency_rule(),
    ]


def build_report_rules() -> list[Rule]:
    """Build the fifteen rules of the full quality report."""
    return build_completeness_rules() + build_row_rules()
