"""Per-node graph metrics: PageRank, triangle counts and k-core numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    desc,
    explode,
    least,
    lit,
    posexplode,
    size,
    when,
)

from shelfspark.operators.graph.base import STEPS_PER_CHECKPOINT, Graph
from shelfspark.operators.joins import lookup
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints


def pagerank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Return the nodes with their weighted `pagerank` after a fixed number of iterations from uniform ranks."""
    uniform_rank = 1 / max(graph.nodes.count(), 1)
    ranks = graph.nodes.select("node", "degree", lit(uniform_rank).alias("pagerank"))
    previous_checkpoints = []
    incoming_rank = F.sum(col("pagerank") * col("weight") / col("source_strength"))
    for step in range(1, iterations + 1):
        ranks = (
            graph.send(ranks)
            .groupBy("target", "target_degree")
            .agg((1 - damping) * uniform_rank + damping * incoming_rank)
            .toDF("node", "degree", "pagerank")
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            ranks = checkpoint(ranks)
            release_checkpoints(*previous_checkpoints)
            previous_checkpoints = [ranks]
    return graph.annotate(ranks, "pagerank")


def triangle_counts(graph: Graph) -> DataFrame:
    """Return the nodes with the number of `triangles` that each belongs to.

    Edges are oriented towards the higher-degree endpoint, which bounds even a hub's out-degree by sqrt(2 * edges).
    Each triangle is found once, by intersecting two adjacency lists instead of enumerating wedges.
    """
    is_forward_edge = (col("source_degree") < col("target_degree")) | (
        (col("source_degree") == col("target_degree")) & (col("source") < col("target"))
    )
    adjacency = checkpoint(
        graph.arcs.filter(is_forward_edge)
        .groupBy("source")
        .agg(collect_list("target").alias("higher"))
    )
    base_edges = repartition_small_input(adjacency).withColumn(
        "target", explode("higher")
    )
    triangle_nodes = lookup(
        base_edges, adjacency.toDF("target", "target_higher"), ["target"]
    ).select(
        concat(
            array("source", "target"), array_intersect("higher", "target_higher")
        ).alias("corners")
    )
    # Both endpoints of a base edge belong to all of its triangles; each common neighbour belongs to one.
    contribution = when(col("index") < 2, col("apexes")).otherwise(1)
    counts = (
        triangle_nodes.select(
            (size("corners") - 2).alias("apexes"),
            posexplode("corners").alias("index", "node"),
        )
        .groupBy("node")
        .agg(F.sum(contribution).alias("triangles"))
    )
    return graph.annotate(counts, "triangles").fillna({"triangles": 0})


def _tighten_core_bounds(graph: Graph, bounds: DataFrame) -> DataFrame:
    """Return, for each node, the largest k such that k neighbours have a bound of at least k (the h-index).

    Neighbours are pre-aggregated by bound, so a hub's window has one row per distinct value, not per neighbour.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("target", "target_degree").orderBy(desc("core"))
    )
    return (
        graph.send(bounds)
        .groupBy(
            "target", "target_degree", least("core", "target_degree").alias("core")
        )
        .count()
        .withColumn("core", least("core", cumulative_count))
        .groupBy("target", "target_degree")
        .agg(F.max("core"))
        .toDF("node", "degree", "core")
    )


def core_numbers(graph: Graph) -> DataFrame:
    """Return the nodes with their exact `core` number.

    Upper bounds start at the node degrees and are tightened until convergence; see Montresor et al., "Distributed
    k-Core Decomposition" (2013).
    """
    bounds = checkpoint(
        graph.nodes.select("node", "degree", col("degree").alias("core"))
    )
    previous_total = None
    while True:
        previous_bounds = bounds
        for _ in range(STEPS_PER_CHECKPOINT):
            bounds = _tighten_core_bounds(graph, bounds)
        bounds, (total,) = checkpoint_with_metrics(bounds, F.sum("core"))
        release_checkpoints(previous_bounds)
        if total == previous_total:
            return graph.annotate(
                bounds.withColumn("core", col("core").cast("int")), "core"
            )
        previous_total = total
