"""Betweenness centrality from the shortest paths of sampled pivots (Brandes and Pich, 2007).

One row per arc and pivot would be billions of rows even for a small graph, so the breadth-first searches (BFS) run as
products of a sparse matrix with blocks of vectors. Nodes are hashed into blocks, and pivots are split into batches. Each
block's outgoing arcs are partitioned once into strips of bounded size and never reshuffled. A BFS level shuffles only
its frontier to the strips, and the resulting partial sums to their target blocks.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfspark.operators.graph.base import Graph, deterministic_sum
from shelfspark.operators.joins import lookup
from shelfspark.operators.sizing import get_shuffle_partitions
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PIVOTS_PER_BATCH = 256
_ARCS_PER_SUM = 512
_STANDARD_ERRORS = 4

# Row kinds, in the order a task must process them. A frontier holds the shortest-path counts of the nodes at one
# distance from each pivot; scores hold each node's sum of dependencies and sum of squared dependencies.
_SCORES, _FRONTIER, _PIVOTS, _MESSAGE = range(4)

_ROW_SCHEMA = pa.schema(
    [
        ("block", pa.int32()),
        ("batch", pa.int32()),
        ("kind", pa.int32()),
        (
            "strip",
            pa.int64(),
        ),  # a message's source strip, which makes the summation order deterministic
        (
            "places",
            pa.list_(pa.int32()),
        ),  # block-local indices of the nodes in this row
        ("pivot_numbers", pa.list_(pa.int32())),
        ("mask", pa.binary()),  # bitmap of nonzero entries, one bit per node and pivot
        ("values", pa.binary()),
        ("sums", pa.list_(pa.float64())),
        ("squares", pa.list_(pa.float64())),
    ]
)


def _get_vector(row: pa.StructScalar, name: str) -> np.ndarray:
    return row[name].values.to_numpy()


def _pack_sparse_matrix(node_indices: np.ndarray, matrix: np.ndarray) -> dict:
    mask = matrix != 0
    return {
        "places": node_indices,
        "mask": np.packbits(mask).tobytes(),
        "values": matrix[mask].tobytes(),
    }


def _accumulate_packed(row: pa.StructScalar, matrix: np.ndarray) -> None:
    mask = (
        np.unpackbits(np.frombuffer(row["mask"].as_buffer(), np.uint8))
        .view(bool)
        .reshape(-1, _PIVOTS_PER_BATCH)
    )
    values = np.zeros(mask.shape)
    values[mask] = np.frombuffer(row["values"].as_buffer())
    matrix[_get_vector(row, "places")] += values


def _aggregate_by_target(
    outgoing: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> dict:
    """Sum the `outgoing` values of `sources` per target. `targets` must be sorted indices within a single block."""
    unique_targets, group_ids = np.unique(targets, return_inverse=True)
    sums = np.zeros((len(unique_targets), _PIVOTS_PER_BATCH))
    for chunk in (
        slice(start, start + _ARCS_PER_SUM)
        for start in range(0, len(sources), _ARCS_PER_SUM)
    ):
        groups, group_starts = np.unique(group_ids[chunk], return_index=True)
        sums[groups] += np.add.reduceat(outgoing[sources[chunk]], group_starts)
    return _pack_sparse_matrix(unique_targets, sums)


def _generate_messages(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """For each frontier row joined to a strip, yield one message per target block, with values summed per target.

    Arcs are sorted by target, so a task keeps only one block's sums in memory at a time.
    """
    for row in (row for batch in batches for row in batch.to_struct_array()):
        outgoing = np.zeros((block_size, _PIVOTS_PER_BATCH))
        _accumulate_packed(row, outgoing)
        is_active = outgoing.any(axis=1)[_get_vector(row, "sources")]
        sources = _get_vector(row, "sources")[is_active]
        blocks, targets = np.divmod(_get_vector(row, "targets")[is_active], block_size)
        header = {
            "kind": _MESSAGE,
            "batch": row["batch"].as_py(),
            "strip": row["strip"].as_py(),
        }
        for start, end in pairwise(
            [*np.unique(blocks, return_index=True)[1], len(blocks)]
        ):
            message = (
                header
                | {"block": blocks[start]}
                | _aggregate_by_target(outgoing, sources[start:end], targets[start:end])
            )
            yield pa.RecordBatch.from_pylist([message], _ROW_SCHEMA)


class _BfsLevel(NamedTuple):
    """One BFS level for all pivots.

    The forward pass (`outwards`) takes the last two frontiers, which hold all visited nodes a message can reach, and
    emits the next. The backward pass takes this level's frontier and emits one with the values its nodes propagate back.
    """

    outwards: bool
    block_size: int

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (block, batch), group in groupby(
            rows, lambda row: (row["block"].as_py(), row["batch"].as_py())
        ):
            for output in self._advance(group):
                yield pa.RecordBatch.from_pylist(
                    [{"block": block, "batch": batch, **output}], _ROW_SCHEMA
                )

    def _advance(self, rows: Iterator[pa.StructScalar]) -> Iterator[dict]:
        path_counts, incoming = np.zeros((2, self.block_size, _PIVOTS_PER_BATCH))
        sums, squares = 0, 0
        for row in rows:
            if (kind := row["kind"].as_py()) == _SCORES:
                sums = _get_vector(row, "sums")
                squares = _get_vector(row, "squares")
            elif kind == _PIVOTS:
                incoming[
                    _get_vector(row, "places"), _get_vector(row, "pivot_numbers")
                ] = 1
            else:
                _accumulate_packed(row, path_counts if kind == _FRONTIER else incoming)

        if self.outwards:
            outgoing = incoming * (path_counts == 0)
        else:
            dependencies = path_counts * incoming
            outgoing = np.divide(
                1 + dependencies,
                path_counts,
                out=np.zeros_like(path_counts),
                where=path_counts > 0,
            )
            yield {
                "kind": _SCORES,
                "sums": sums + dependencies.sum(1),
                "squares": squares + (dependencies**2).sum(1),
            }
        if len(active_nodes := np.flatnonzero(outgoing.any(axis=1))):
            yield {
                "kind": _FRONTIER,
                **_pack_sparse_matrix(active_nodes, outgoing[active_nodes]),
            }


class _Strips(NamedTuple):
    """The `arcs`, one row per strip in fixed `partitions`, and the routing table (`routes`) from blocks to strips.

    The arcs are cached on top of a checkpoint, so a lost executor's partitions are simply read again.
    """

    arcs: DataFrame
    routes: DataFrame
    partitions: int
    block_size: int

    @classmethod
    def lay_out(
        cls, graph: Graph, indexed_nodes: DataFrame, block_size: int
    ) -> "_Strips":
        strips_per_block = ceil(
            F.sum("degree").over(Window.partitionBy("block")) / graph.arcs_per_piece
        )
        arcs = graph.send(
            indexed_nodes.select(
                "node", "degree", "block", "place", strips_per_block.alias("pieces")
            )
        )
        global_indices = indexed_nodes.select(
            "node", col("block").cast("bigint") * block_size + col("place")
        )
        strip_id = shiftleft(col("block").cast("bigint"), 32) + pmod(
            F.hash("slot"), "pieces"
        )
        grouped = lookup(
            arcs, global_indices.toDF("target", "slot"), ["target"]
        ).groupBy("block", strip_id.alias("strip"))
        grouped = grouped.agg(
            sort_array(collect_list(struct("slot", "place"))).alias("arcs")
        )
        strips = grouped.select("block", "strip", "arcs.place", "arcs.slot").toDF(
            "block", "strip", "sources", "targets"
        )
        strips, (num_strips,) = checkpoint_with_metrics(strips, count("*"))
        num_partitions = max(
            1, min(num_strips, get_shuffle_partitions(indexed_nodes.sparkSession))
        )
        partitioned = (
            strips.drop("block").repartition(num_partitions, "strip").persist()
        )
        partitioned.count()
        return cls(
            partitioned, strips.select("block", "strip"), num_partitions, block_size
        )

    def send(self, frontier: DataFrame) -> DataFrame:
        routed = (
            frontier.drop("strip")
            .join(self.routes, "block")
            .repartition(self.partitions, "strip")
        )
        joined = routed.join(self.arcs.hint("merge"), "strip")
        return joined.mapInArrow(
            partial(_generate_messages, block_size=self.block_size),
            from_arrow_schema(_ROW_SCHEMA),
        )


def _select_pivots(indexed_nodes: DataFrame, pivot_range: range) -> DataFrame:
    """Select the nodes at `pivot_range` in a fixed pseudorandom order. Only this bounded sample is numbered in one task."""
    order = [xxhash64("name"), col("name")]
    pivot_index = row_number().over(Window.orderBy(*order)) - 1
    batch_columns = {
        "batch": floor(pivot_index / _PIVOTS_PER_BATCH).cast("int"),
        "number": pivot_index % _PIVOTS_PER_BATCH,
    }
    sampled = (
        indexed_nodes.orderBy(*order)
        .limit(pivot_range.stop)
        .offset(pivot_range.start)
        .withColumns(batch_columns)
    )
    pivots = sampled.groupBy("block", "batch").agg(
        collect_list(struct("place", "number")).alias("pivots")
    )
    array_columns = [
        col("pivots.place").alias("places"),
        col("pivots.number").alias("pivot_numbers"),
    ]
    return pivots.select(
        "block",
        "batch",
        lit(_PIVOTS).alias("kind"),
        lit(0).alias("strip"),
        *array_columns,
    )


def _compute_dependencies(
    indexed_nodes: DataFrame, strips: _Strips, pivot_range: range
) -> DataFrame:
    """Run the forward and backward passes for the pivots, and sum the dependencies and their squares per batch and node."""

    def run_level(inputs: list[DataFrame], outwards: bool) -> DataFrame:
        return (
            reduce(DataFrame.union, inputs)
            .repartition(strips.partitions, "block", "batch")
            .sortWithinPartitions("block", "batch", "kind", "strip")
            .mapInArrow(
                _BfsLevel(outwards, strips.block_size).run,
                from_arrow_schema(_ROW_SCHEMA),
            )
        )

    frontiers = []
    incoming = _select_pivots(indexed_nodes, pivot_range)
    while True:
        current, (num_rows,) = checkpoint_with_metrics(
            run_level([incoming, *frontiers[-2:]], outwards=True), count("*")
        )
        if not num_rows:
            break
        frontiers.append(current)
        incoming = strips.send(current)
    is_score = col("kind") == _SCORES
    for frontier in reversed(frontiers[1:]):
        inputs, previous = [
            current.where(is_score),
            strips.send(current.where(~is_score)),
            frontier,
        ], current
        current = checkpoint(run_level(inputs, outwards=False))
        release_checkpoints(previous, frontier)
    scores = posexplode(arrays_zip("sums", "squares")).alias("place", "scores")
    dependencies = checkpoint(
        current.select("block", scores).select("block", "place", "scores.*")
    )
    release_checkpoints(current, frontiers[0])
    return dependencies


def betweenness(
    graph: Graph,
    absolute_error: float = 0.01,
    relative_error: float = 0.1,
    first_pivots: int = 1024,
    nodes_per_block: int = 1024,
) -> DataFrame:
    """Return the nodes with their `betweenness`: the fraction of shortest paths between two other nodes that pass
    through the node, averaged over all such pairs.

    The pivot count doubles until, for every node, four standard errors are within `absolute_error` plus
    `relative_error` times its value. The required pivot count does not grow with the graph: at most
    4,096 with the defaults. Values are exact for graphs of up to `first_pivots` nodes.
    """
    num_nodes = graph.nodes.count()
    if num_nodes < 3:
        return graph.nodes.withColumn("betweenness", lit(0.0))
    num_blocks = max(2, math.ceil(num_nodes / nodes_per_block))
    blocked_nodes = graph.nodes.withColumn(
        "block", pmod(F.hash("node"), lit(num_blocks))
    )
    local_index = row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    indexed_nodes, (block_size,) = checkpoint_with_metrics(
        blocked_nodes.withColumn("place", local_index), F.max("place") + 1
    )
    strips = _Strips.lay_out(graph, indexed_nodes, block_size)

    scale = num_nodes / (num_nodes - 1) / (num_nodes - 2)
    scores = []
    pivot_range = range(min(first_pivots, num_nodes))
    while True:
        scores.append(_compute_dependencies(indexed_nodes, strips, pivot_range))
        num_pivots = pivot_range.stop
        mean = deterministic_sum("sums") / num_pivots
        mean_square = deterministic_sum("squares") / num_pivots
        standard_error = sqrt(
            F.abs(mean_square - mean**2) * (1 / num_pivots - 1 / num_nodes)
        )
        excess_error = (
            scale * (_STANDARD_ERRORS * standard_error - relative_error * mean)
            - absolute_error
        )
        scores_by_node = reduce(DataFrame.union, scores).groupBy("block", "place")
        estimates = scores_by_node.agg(
            (scale * mean).alias("betweenness"), excess_error.alias("excess")
        )
        if num_pivots == num_nodes or estimates.where(col("excess") > 0).isEmpty():
            strips.arcs.unpersist()
            return indexed_nodes.join(estimates, ["block", "place"]).select(
                *graph.nodes.columns, "betweenness"
            )
        pivot_range = range(num_pivots, min(2 * num_pivots, num_nodes))
