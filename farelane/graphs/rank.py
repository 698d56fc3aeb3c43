"""PageRank over the zone graph, weighted by trip count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farelane.functions.numbers import or_zero
from farelane.operators.adapters import union_by_name
from farelane.operators.routes import count_trips_by_route
from farelane.workspace import materialize, materialize_with_metrics, steps


def zone_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each zone's pickup count, dropoff count and PageRank ``score``.

    With probability ``damping`` the random walk follows an outgoing trip; otherwise, and always from zones with no
    pickups, it teleports to a random zone. Iteration stops when the total absolute change is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1.")
    with steps(trips.sparkSession, "zone-rank") as store:
        edges = store(
            count_trips_by_route(trips).toDF("zone_id", "destination", "trips")
        )
        endpoints = [
            edges.selectExpr("zone_id", "trips AS pickups"),
            edges.selectExpr("destination AS zone_id", "trips AS dropoffs"),
        ]
        totals = (or_zero(F.sum(name)).alias(name) for name in ("pickups", "dropoffs"))
        zones = store(union_by_name(endpoints).groupBy("zone_id").agg(*totals))
        transition_prob = (damping * col("trips") / col("pickups")).alias("chance")
        transitions = store(
            edges.join(zones, "zone_id").select(
                "zone_id", "destination", transition_prob
            )
        )

        # A score is the probability mass from incoming edges plus a uniform share of the remaining mass.
        zone_count = zones.count()
        inflows = zones.select("zone_id", lit(0.0).alias("followed"))
        score, delta = lit(1 / max(zone_count, 1)), 1.0
        while zone_count and delta >= tolerance:
            contribs = transitions.join(inflows, "zone_id").select(
                "destination", score * col("chance")
            )
            updated = union_by_name(
                [
                    contribs.toDF("zone_id", "followed"),
                    inflows.selectExpr("zone_id", "followed AS before"),
                ]
            )
            updated = updated.groupBy("zone_id").agg(
                *(or_zero(F.sum(name)).alias(name) for name in ("followed", "before"))
            )
            delta_expr = F.sum(F.abs(col("followed") - col("before")))
            inflows, (total_inflow, delta) = materialize_with_metrics(
                store, updated, F.sum("followed"), delta_expr
            )
            score = col("followed") + (1 - total_inflow) / zone_count
        return materialize(
            zones.join(inflows.select("zone_id", score.alias("score")), "zone_id"),
            "zone-scores",
        )
