"""Connected components by alternating large-star and small-star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the
logarithm of a component's size, not with its diameter, and the number of edges never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from shelfspark.operators.joins import lookup
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")


def _rewire(
    edges: DataFrame, new_high: Column, new_low: Column
) -> tuple[DataFrame, bool]:
    """Return the deduplicated edges with their new endpoints, and whether any `low` endpoint decreased."""
    changed = bool_or(new_low < col("low"))
    rewired = edges.groupBy(new_high.alias("high"), new_low.alias("low")).agg(
        changed.alias("moved")
    )
    checkpointed, (any_changed,) = checkpoint_with_metrics(rewired, bool_or("moved"))
    return checkpointed, bool(any_changed)


def _large_star(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Connect each node's higher-ID neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return _rewire(joined, col("high"), coalesce("lowest", "low"))


def _small_star(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Connect each node and its lower-ID neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _rewire(joined, new_high, col("lowest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with the minimum node ID of its `component`, ignoring self-loops."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    star_edges = checkpoint(
        non_loop_edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
    )
    while True:
        large_star_edges, large_star_changed = _large_star(star_edges)
        release_checkpoints(star_edges)
        star_edges, small_star_changed = _small_star(large_star_edges)
        release_checkpoints(large_star_edges)
        if not (large_star_changed or small_star_changed):
            roots = star_edges.select("low", "low").distinct()
            return star_edges.drop("moved").union(roots).toDF("node", "component")
