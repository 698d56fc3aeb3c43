"""Community detection by modularity optimization, to find service areas: groups of zones with mostly internal trips.

This is the Louvain method (Blondel et al., 2008, "Fast unfolding of communities in large networks") with parallel node
moves. Each merge is followed by a zone-level refinement pass, so that no zone remains misassigned. Gains are
compared as exact integers, so results do not depend on rounding or row order.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from farelane.functions.numbers import or_zero
from farelane.operators.joins import join_null_safe
from farelane.operators.places import join_zone_attributes
from farelane.operators.routes import count_trips_by_route
from farelane.workspace import (
    Materializer,
    materialize,
    materialize_with_metrics,
    steps,
)


class _CommunityAssignment(NamedTuple):
    """Each ``node`` with its ``trips``, its ``community``, and the ``gain`` of moving it alone to its best ``target``.

    Gains and modularity are scaled by the square of the graph's total weight, so they are integers.
    """

    nodes: DataFrame
    modularity: int
    best_gain: int
    best_node: int | None


def zone_communities(
    trips_df: DataFrame, zones_df: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Return each zone's trip count to and from other zones, its ``community_id`` and the overall ``modularity``.

    Each community is labeled with its minimum zone id. The result is deterministic and scores at least as high as
    grouping by borough. No single zone move or merge of two communities can raise modularity by more than ``min_gain``.
    """
    with steps(trips_df.sparkSession, "zone-communities") as checkpoint:
        routes_df = (
            count_trips_by_route(trips_df)
            .toDF("node", "neighbour", "weight")
            .where("node != neighbour")
        )
        symmetric_df = routes_df.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)", "weight"
        )
        edges_df = checkpoint(_sum_edge_weights(symmetric_df))
        search = _ModularitySearch(
            checkpoint, edges_df.agg(F.sum("weight")).first()[0] or 0, min_gain
        )
        nodes_df = checkpoint(
            edges_df.groupBy("node")
            .agg(F.sum("weight").alias("trips"))
            .withColumn("community", col("node"))
        )
        modularity = 0.0
        if search.total:
            assignment = search.louvain(edges_df, search.assess(edges_df, nodes_df))
            boroughs_df = join_zone_attributes(
                nodes_df.drop("community"), zones_df, "node", community="borough"
            )
            borough_baseline = search.assess(
                edges_df, _relabel_by_min_node(boroughs_df)
            )
            if assignment.modularity < borough_baseline.modularity:
                assignment = search.louvain(edges_df, borough_baseline)
            nodes_df, modularity = (
                _relabel_by_min_node(assignment.nodes),
                assignment.modularity / search.total**2,
            )
        result_df = nodes_df.selectExpr(
            "node AS zone_id", "trips", "community AS community_id"
        )
        return materialize(
            result_df.withColumn("modularity", lit(modularity)), "zone-communities"
        )


def _sum_edge_weights(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))


def _relabel_by_min_node(nodes_df: DataFrame) -> DataFrame:
    labels_df = nodes_df.groupBy("community").agg(F.min("node").alias("lowest"))
    return join_null_safe(nodes_df, labels_df, ["community"]).selectExpr(
        "node", "trips", "lowest AS community"
    )


@dataclass(frozen=True)
class _ModularitySearch:
    """Modularity optimization on a graph whose edge weights, counted in both directions, sum to ``total``."""

    store: Materializer
    total: int
    min_gain: float

    def louvain(
        self, edges_df: DataFrame, assignment: _CommunityAssignment
    ) -> _CommunityAssignment:
        """Alternate local node moves and community merges until modularity converges."""
        while True:
            assignment = self.climb(edges_df, assignment)
            members_df = assignment.nodes.select("node", "community")
            community_edges_df = edges_df.join(members_df, "node").join(
                members_df.toDF("neighbour", "other"), "neighbour"
            )
            community_edges_df = self.store(
                _sum_edge_weights(
                    community_edges_df.selectExpr(
                        "community AS node", "other AS neighbour", "weight"
                    )
                )
            )
            communities_df = assignment.nodes.groupBy("community").agg(
                F.sum("trips").alias("trips")
            )
            merged = self.climb(
                community_edges_df,
                self.assess(
                    community_edges_df,
                    communities_df.withColumn("node", col("community")),
                ),
            )
            if merged.modularity == assignment.modularity:
                return assignment
            merge_mapping_df = merged.nodes.selectExpr(
                "node AS community", "community AS merged"
            )
            remapped_df = assignment.nodes.join(merge_mapping_df, "community")
            assignment = self.assess(
                edges_df, remapped_df.withColumn("community", col("merged"))
            )

    def climb(
        self, edges_df: DataFrame, assignment: _CommunityAssignment
    ) -> _CommunityAssignment:
        """Apply improving moves in parallel. On conflict, fall back to higher-gain moves, then the single best move."""
        while assignment.best_gain > self.min_gain * self.total**2:
            parallel_conditions = (
                expr(f"may_join AND 2 * gain > {threshold}BD")
                for threshold in (0, assignment.best_gain)
            )
            for should_move in (
                *parallel_conditions,
                col("node") == assignment.best_node,
            ):
                community = when(should_move, col("target")).otherwise(col("community"))
                candidate = self.assess(
                    edges_df, assignment.nodes.withColumn("community", community)
                )
                if candidate.modularity >= assignment.modularity + assignment.best_gain:
                    break
            assignment = candidate
        return assignment

    def assess(self, edges_df: DataFrame, nodes_df: DataFrame) -> _CommunityAssignment:
        """Compute modularity and each node's best move from the ``node``, ``trips`` and ``community`` columns."""
        community_volume = (
            F.sum("trips").over(Window.partitionBy("community")).cast("decimal(18)")
        )
        volumes_df = nodes_df.select(
            "node", "trips", "community", community_volume.alias("size")
        )
        target_weights_df = edges_df.join(
            volumes_df.toDF("neighbour", "its_trips", "target", "target_size"),
            "neighbour",
        )
        target_weights_df = target_weights_df.groupBy(
            "node", "target", "target_size"
        ).agg(
            F.sum("weight").alias("pull"),
            expr("sum(IF(node = neighbour, weight, 0))").alias("loop"),
        )
        total_weight = expr(f"{self.total}BD")
        is_same_community = col("target") == col("community")
        move_score = total_weight * col("pull") - expr(
            "trips * (target_size - size + trips)"
        )
        # To prevent endless swaps, a singleton only joins a community of larger volume, or equal volume and lower id.
        is_move_allowed = expr(
            "size > trips OR target_size > size OR target_size = size AND target < community"
        )
        candidate_move = struct(
            move_score.alias("appeal"), "target", is_move_allowed.alias("may_join")
        )
        node_stats = target_weights_df.join(volumes_df, "node").groupBy(
            *volumes_df.columns
        )
        node_stats = node_stats.agg(
            F.max(when(~is_same_community, candidate_move)).alias("best"),
            or_zero(F.sum(when(is_same_community, col("pull")))).alias("inside"),
            F.sum("loop").alias("loop"),
        )
        gain = 2 * (col("best.appeal") - total_weight * expr("inside - loop"))
        modularity_term = total_weight * col("inside") - expr("trips * size")
        moves_df = node_stats.select(
            "node",
            "trips",
            "community",
            "best.*",
            gain.alias("gain"),
            modularity_term.alias("term"),
        )
        best_move = F.max(struct("gain", "node"))
        moves_df, (modularity, best_gain, best_node) = materialize_with_metrics(
            self.store, moves_df, F.sum("term"), best_move.gain, best_move.node
        )
        return _CommunityAssignment(
            moves_df, int(modularity), int(best_gain or 0), best_node
        )
