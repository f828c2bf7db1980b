"""Louvain community detection (Blondel et al., 2008), maximising modularity with parallel node moves."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelfspark.operators.graph.base import Graph, deterministic_sum
from shelfspark.operators.graph.components import connected_components
from shelfspark.operators.joins import lookup
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints

# Percentage of nodes allowed to move: initially, then after each step that does not improve modularity. If all
# nodes moved in every step, neighbours would swap communities indefinitely.
_MOVING_PERCENT = (60, 35, 25)

# Stop early once the total modularity gain over this many steps is less than a tenth of `min_gain`.
_MAX_STALLED_STEPS = 4

_MEMBER_COLUMNS = ["node", "degree", "strength", "community"]


def _modularity_gains(
    graph: Graph, assignments: DataFrame, total_strength: int
) -> DataFrame:
    """Compute half the modularity gain of placing each node in its current community and in each adjacent one."""
    community_strengths = assignments.groupBy("community").agg(
        F.sum("strength").alias("community_strength")
    )
    assignments = lookup(
        assignments.select(*_MEMBER_COLUMNS), community_strengths, ["community"]
    )
    target_renames = {
        "target": "node",
        "target_degree": "degree",
        "target_strength": "strength",
    }
    messages = (
        graph.send(assignments.drop("strength"))
        .withColumnsRenamed(target_renames)
        .withColumn("is_own", lit(False))
    )
    current = assignments.withColumns({"weight": lit(0), "is_own": lit(True)})

    strength = col("strength")
    is_own = bool_or("is_own")
    other_members_strength = col("community_strength") - when(
        is_own, strength
    ).otherwise(0)
    gain = (
        F.sum("weight") - strength / total_strength * other_members_strength
    ) / total_strength
    candidates = current.union(messages.select(*current.columns)).groupBy(
        *assignments.columns
    )
    return candidates.agg(gain.alias("gain"), is_own.alias("is_own"))


def _move_to_best_community(gains: DataFrame, can_move: Column) -> DataFrame:
    """Return the assignments after moving each node that satisfies `can_move` to its highest-gain community.

    `fit` is the node's contribution to modularity before the move, up to a constant, and `room` is the modularity
    gain of its best move if no other node moves.
    """
    current = max_by("community", "is_own")
    best = max_by("community", struct("gain", "is_own", "community"))
    current_gain = max_by("gain", "is_own")
    return gains.groupBy("node", "degree", "strength").agg(
        when(can_move, best).otherwise(current).alias("community"),
        current_gain.alias("fit"),
        (2 * (F.max("gain") - current_gain)).alias("room"),
    )


class _LocalMoveOptimiser:
    """Runs Louvain's local moving phase, sampling the movable nodes by a hash of the node and step number."""

    def __init__(self, total_strength: int, min_gain: float):
        self.total_strength = total_strength
        self.min_gain = min_gain
        self.step_numbers = count()

    def improve(self, graph: Graph, assignments: DataFrame) -> tuple[DataFrame, float]:
        """Return the nodes with the best communities found starting from `assignments`, and the modularity gain.

        Runs with no iteration limit until the total potential gain is below `min_gain` or progress stalls.
        """
        best, scores, checkpoints, move_percentages = (
            assignments,
            [],
            [],
            list(_MOVING_PERCENT),
        )
        while True:
            can_move = (
                pmod(xxhash64("node", lit(next(self.step_numbers))), lit(100))
                < move_percentages[0]
            )
            updated = _move_to_best_community(
                _modularity_gains(graph, assignments, self.total_strength), can_move
            )
            updated, (score, potential_gain) = checkpoint_with_metrics(
                updated, deterministic_sum("fit"), deterministic_sum("room")
            )
            if scores and score <= scores[-1]:
                move_percentages = move_percentages[1:] or move_percentages
            if scores and score > max(scores):
                best = assignments
            scores.append(score)
            release_checkpoints(*[df for df in checkpoints if df is not best])
            checkpoints, assignments = [
                *(df for df in checkpoints if df is best),
                updated,
            ], updated
            if (
                potential_gain < self.min_gain
                or max(scores) - max(scores[:-_MAX_STALLED_STEPS], default=-math.inf)
                < self.min_gain / 10
            ):
                break
        improved = checkpoint(graph.annotate(best, "community"))
        release_checkpoints(*checkpoints)
        return improved, max(scores) - scores[0]


def _community_edges(graph: Graph, assignments: DataFrame) -> DataFrame:
    """Return each undirected edge (`a`, `b`) once, with the communities of both endpoints."""
    edges = graph.arcs.filter(col("source") < col("target")).withColumnsRenamed(
        {"source": "a", "target": "b"}
    )
    for endpoint in ("a", "b"):
        edges = lookup(
            edges,
            assignments.select("node", "community").toDF(
                endpoint, f"{endpoint}_community"
            ),
            [endpoint],
        )
    return edges


def _coarsen_graph(graph: Graph, assignments: DataFrame) -> Graph:
    """Collapse each community into a node named after it. Intra-community edges become self-loops."""
    endpoint_cols = ("a_community", "b_community")
    grouped_edges = _community_edges(graph, assignments).groupBy(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    )
    return Graph.from_edges(
        grouped_edges.agg(F.sum("weight").alias("weight")), graph.arcs_per_piece
    )


def detect_communities(graph: Graph, min_gain: float = 0.005) -> DataFrame:
    """Return the nodes with their `community` ID. The result is deterministic for a given graph.

    Communities are merged level by level until a level improves modularity by less than `min_gain`, followed by a
    final local moving phase on the original nodes. Parallel moves can leave a community disconnected, so each of its
    connected components becomes a separate community, which can only increase modularity.
    """
    total_strength = graph.nodes.agg(F.sum("strength")).first()[0]
    if not total_strength:
        return graph.nodes.withColumn("community", col("node"))
    optimiser = _LocalMoveOptimiser(total_strength, min_gain)

    level_graph = graph
    assignments = checkpoint(graph.nodes.withColumn("community", col("name")))
    while True:
        level_assignments, gain = optimiser.improve(
            level_graph, level_graph.nodes.withColumn("community", col("node"))
        )
        merged = lookup(
            assignments,
            level_assignments.select("name", "community").toDF("community", "merged"),
            ["community"],
        )
        stale_checkpoints = [
            assignments,
            level_assignments,
            *([] if level_graph is graph else [level_graph.nodes, level_graph.arcs]),
        ]
        assignments = checkpoint(
            merged.withColumn("community", col("merged")).select(*_MEMBER_COLUMNS)
        )
        release_checkpoints(*stale_checkpoints)
        if gain < min_gain:
            break
        level_graph = _coarsen_graph(graph, assignments)
    assignments, _ = optimiser.improve(graph, assignments)

    internal_edges = _community_edges(graph, assignments).filter(
        col("a_community") == col("b_community")
    )
    components = graph.annotate(connected_components(internal_edges), "component")
    return components.select(
        *graph.nodes.columns, coalesce("component", "node").alias("community")
    )
