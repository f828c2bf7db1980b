"""Resolve parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct, when

from shelfspark.operators.joins import lookup
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints


def with_leaf_flags(nodes: DataFrame) -> DataFrame:
    """Add an `is_leaf` column that is true when no row references the `node_id` as its `parent_id`."""
    parents = nodes.select(
        col("parent_id").alias("node_id"), lit(False).alias("is_leaf")
    ).distinct()
    return nodes.join(parents, "node_id", "left").fillna({"is_leaf": True})


def _pointer_doubling_step(state: DataFrame, separator: str) -> DataFrame:
    """Extend each node's partial path with the partial path of the ancestor that `above` points to."""
    has_next_ancestor = col("above").isNotNull()
    ancestor_paths = state.select(
        col("node_id").alias("above"),
        struct("above", "root_id", "level", "path").alias("upper"),
    )
    descendant_leaves = (
        state.filter(has_next_ancestor)
        .groupBy(col("above").alias("node_id"))
        .agg(F.sum("leaves").alias("deeper"))
    )
    return (
        lookup(state, ancestor_paths, ["above"], "left")
        .join(descendant_leaves, "node_id", "left")
        .select(
            "node_id",
            col("upper.above").alias("above"),
            coalesce("root_id", "upper.root_id").alias("root_id"),
            (col("level") + coalesce("upper.level", lit(0))).alias("level"),
            concat_ws(separator, "upper.path", "path").alias("path"),
            (col("leaves") + coalesce("deeper", lit(0))).alias("leaves"),
        )
    )


def resolve_tree(nodes: DataFrame, separator: str) -> DataFrame:
    """Compute each node's root, level, path and leaf count from rows of `node_id`, `parent_id` and `name`.

    Uses pointer doubling: after k steps, a node's path covers 2^k nodes starting from itself, and its leaf count
    covers leaves less than 2^k levels below, so a tree of depth d takes about log2(d) steps. Nodes in or below a
    cycle, or below a missing parent, never reach a root and get null results. They are detected when a step resolves
    no additional nodes to a root.
    """
    state = checkpoint(
        with_leaf_flags(nodes).select(
            "node_id",
            col("parent_id").alias("above"),
            when(col("parent_id").isNull(), col("node_id")).alias("root_id"),
            lit(1).alias("level"),
            col("name").alias("path"),
            col("is_leaf").cast("bigint").alias("leaves"),
        )
    )
    previous_rooted_count = None
    while True:
        previous_state = state
        next_state = _pointer_doubling_step(state, separator)
        state, (rooted_count, pending_count) = checkpoint_with_metrics(
            next_state, count("root_id"), count("above")
        )
        release_checkpoints(previous_state)
        if not pending_count or rooted_count == previous_rooted_count:
            break
        previous_rooted_count = rooted_count
    is_rooted = col("root_id").isNotNull()
    return state.select(
        "node_id",
        is_rooted.alias("is_rooted"),
        "root_id",
        *[
            when(is_rooted, col(name)).alias(name)
            for name in ("level", "path", "leaves")
        ],
    )
