"""An undirected weighted graph, structured for repeated message passing along its edges."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    stack,
)

from shelfspark.operators.joins import lookup
from shelfspark.operators.merge import with_unique_ids
from shelfspark.operators.sizing import fits_broadcast
from shelfspark.scratch import checkpoint, release_checkpoints

ARCS_PER_CHUNK = 50_000

# Iterations that need no convergence check are chained, and their lineage is truncated only at this interval.
STEPS_PER_CHECKPOINT = 5


class Graph(NamedTuple):
    """`nodes` holds each node's `name`, ID (`node`), `degree` and `strength` (the sum of its edge weights).

    `arcs` holds each edge in both directions: the `weight`, the ID, degree and strength of its `source` and
    `target`, and a salt (`piece`) that spreads a high-degree node's arcs across tasks to avoid skewed joins.
    """

    nodes: DataFrame
    arcs: DataFrame
    arcs_per_piece: int

    @classmethod
    def from_edges(
        cls, edges: DataFrame, arcs_per_piece: int = ARCS_PER_CHUNK
    ) -> "Graph":
        """Build a graph from distinct edges (`a`, `b`, `weight`). A self-loop counts twice for its node but adds no arc."""
        endpoints = stack(lit(2), "a", "b", "b", "a").alias(
            "source_name", "target_name"
        )
        edges = checkpoint(edges.select("a", "b", "weight"))
        arcs = edges.select(endpoints, "weight")
        node_aggs = [count("*").alias("degree"), F.sum("weight").alias("strength")]
        nodes = checkpoint(
            with_unique_ids(
                arcs.groupBy(col("source_name").alias("name")).agg(*node_aggs),
                "node",
                ["name"],
            )
        )
        for side in ("source", "target"):
            arcs = lookup(
                arcs,
                nodes.toDF(f"{side}_name", f"{side}_degree", f"{side}_strength", side),
                [f"{side}_name"],
            )
        salt = pmod(F.hash("target"), _pieces("source_degree", arcs_per_piece))
        arcs = arcs.filter(col("source") != col("target")).withColumn("piece", salt)
        graph = cls(
            nodes, checkpoint(arcs.drop("source_name", "target_name")), arcs_per_piece
        )
        release_checkpoints(edges)
        return graph

    def send(self, values: DataFrame) -> DataFrame:
        """Join each arc to its source node's row in `values`, which must have `node` and `degree` columns."""
        salts = explode(sequence(lit(0), _pieces("degree", self.arcs_per_piece) - 1))
        replicated = (
            values.withColumn("piece", salts)
            .withColumnRenamed("node", "source")
            .drop("degree")
        )
        # `values` has one row per node, so use the measured size of `nodes` as a proxy for its size.
        return self.arcs.join(
            broadcast(replicated) if fits_broadcast(self.nodes) else replicated,
            ["source", "piece"],
        )

    def annotate(self, values: DataFrame, column: str) -> DataFrame:
        """Left join `column` from `values` onto the nodes; unmatched nodes get null."""
        return self.nodes.join(values.select("node", column), "node", "left")


def _pieces(degree_column: str, arcs_per_piece: int) -> Column:
    return ceil(col(degree_column) / arcs_per_piece).cast("int")


def deterministic_sum(column: str) -> Column:
    """Sum doubles as decimals so that the result is independent of row order, for values that drive control flow."""
    return F.sum(col(column).cast("decimal(38,14)")).cast("double")
