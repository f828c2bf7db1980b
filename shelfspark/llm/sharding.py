"""Sharding by balanced label propagation: co-locate linked documents while balancing shard sizes in bytes.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013). A connected component
starts on a single shard if the size limits allow, and is otherwise split across shards. Documents then move
iteratively to the shard that holds most of their neighbours, subject to the limits. Unlinked documents do not affect
the edge cut, so they are assigned last to balance the shards.

Limits are enforced on totals per hash bucket (the `lot` column). The bucket count depends only on the shard count.
"""

import heapq
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    greatest,
    least,
    length,
    lit,
    max_by,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfspark.llm.documents import read_corpus_table
from shelfspark.operators.graph.base import Graph
from shelfspark.operators.graph.components import connected_components
from shelfspark.operators.joins import lookup
from shelfspark.operators.ranking import with_contiguous_index
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints

NUM_SHARDS = 16

_BUCKETS_PER_SHARD = 1024


class ShardLimits(NamedTuple):
    """Final shard size bounds, `floor` to `capacity`. `filler` is the unassigned bytes of unlinked documents."""

    capacity: float
    floor: float = 0
    filler: int = 0

    def shortfall(self, loads: Sequence[int]) -> float:
        """Return the total bytes needed to bring every shard up to the floor."""
        return sum(max(self.floor - load, 0) for load in loads)


def _hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(num_buckets))


def _create_bucket_lookup(
    spark: SparkSession, rows: Sequence[Sequence[int]], *column_names: str
) -> DataFrame:
    """Create a broadcast lookup table of integer columns with one row per bucket."""
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return broadcast(spark.createDataFrame(pa.table(columns)))


def _assign_to_least_loaded(
    df: DataFrame, loads: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Assign buckets to the least-loaded shard, largest first. Return the rows with a `shard` and the new loads."""
    df = df.withColumn(
        "lot", _hash_bucket(len(loads) * _BUCKETS_PER_SHARD, "doc_id", "size")
    )
    buckets = df.groupBy("lot").agg(F.sum("size").alias("size")).collect()
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    assignments = []
    for bucket, size in sorted(buckets, key=lambda row: (-row["size"], row["lot"])):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + size, shard))
        assignments.append((bucket, shard))
    assigned_df = df.join(
        _create_bucket_lookup(df.sparkSession, assignments, "lot", "shard"), "lot"
    ).drop("lot")
    return assigned_df, [
        load for load, _ in sorted(load_heap, key=lambda pair: pair[1])
    ]


def assign_whole_buckets(
    buckets: Sequence[tuple[int, int]], shards: int, limits: ShardLimits
) -> tuple[list[tuple], list[int]]:
    """Assign each (bucket, size) to the least-loaded shard, largest first. Return the assignments and shard loads.

    A bucket is skipped if it would exceed the capacity or leave too few bytes for the other shards to reach the floor.
    """
    load_heap = [(0, shard) for shard in range(shards)]
    assignments = []
    surplus_budget = (
        sum(size for _, size in buckets) + limits.filler - shards * limits.floor
    )
    for bucket, size in sorted(buckets, key=lambda pair: (-pair[1], pair[0])):
        load, shard = load_heap[0]
        surplus = max(load + size - max(load, limits.floor), 0)
        if load + size <= limits.capacity and surplus <= surplus_budget:
            heapq.heapreplace(load_heap, (load + size, shard))
            assignments.append((bucket, shard))
            surplus_budget -= surplus
    return assignments, [
        load for load, _ in sorted(load_heap, key=lambda pair: pair[1])
    ]


def _initial_assignment(
    graph: Graph, nodes: DataFrame, shards: int, limits: ShardLimits
) -> tuple[DataFrame, list[int]]:
    """Return the nodes with an initial `shard`, and the shard loads. Only large components get their own bucket."""
    edges = (
        graph.arcs.filter(col("source") < col("target"))
        .select("source", "target")
        .toDF("a", "b")
    )
    members = checkpoint(nodes.join(connected_components(edges), "node"))
    num_buckets = shards * _BUCKETS_PER_SHARD
    is_large = col("size") > limits.capacity / _BUCKETS_PER_SHARD
    bucket = when(is_large, -col("component")).otherwise(
        _hash_bucket(num_buckets, "component")
    )
    components = checkpoint(
        members.groupBy("component")
        .agg(F.sum("size").alias("size"))
        .withColumn("lot", bucket)
    )
    assignments, loads = assign_whole_buckets(
        components.groupBy("lot").sum("size").collect(), shards, limits
    )
    component_shards = components.join(
        _create_bucket_lookup(nodes.sparkSession, assignments, "lot", "shard"), "lot"
    ).select("component", "shard")
    node_shards = lookup(
        members, checkpoint(component_shards), ["component"], "left"
    ).drop("component")
    overflow_nodes, loads = _assign_to_least_loaded(
        node_shards.filter(col("shard").isNull()).drop("shard"), loads
    )
    return node_shards.dropna(subset="shard").unionByName(overflow_nodes), loads


def _propose_moves(graph: Graph, node_shards: DataFrame, iteration: int) -> DataFrame:
    """Find nodes with more neighbours in another shard (`wanted`) than in their own; `gain` is the difference."""
    messages = graph.send(
        node_shards.select("node", "degree", col("shard").alias("wanted"))
    )
    votes = messages.groupBy(col("target").alias("node"), "wanted").agg(
        F.sum("weight").alias("votes")
    )
    local_votes = F.sum(when(col("wanted") == col("shard"), col("votes")).otherwise(0))
    best_shard = max_by(
        "wanted", struct("votes", xxhash64("node", "wanted", lit(iteration)))
    )
    candidates = votes.join(node_shards, "node").groupBy(
        "node", "degree", "size", "shard"
    )
    return candidates.agg(
        best_shard.alias("wanted"), (F.max("votes") - local_votes).alias("gain")
    ).filter(col("gain") > 0)


def _filter_conflicting_moves(
    graph: Graph, proposals: DataFrame, iteration: int
) -> DataFrame:
    """Keep proposals whose gain stays positive if higher-priority neighbours also move, to prevent oscillation.

    Applying any subset of these moves reduces the edge cut by at least their total gain. Low-degree nodes have
    priority in even iterations, and high-degree nodes in odd ones.
    """
    source_key = array("source_degree", "source")
    target_key = array("target_degree", "target")
    outgoing = proposals.select(
        "node", "degree", col("shard").alias("leaves"), col("wanted").alias("enters")
    )
    messages = graph.send(outgoing).filter(
        source_key > target_key if iteration % 2 else source_key < target_key
    )
    neighbour_moves = messages.groupBy(
        col("target").alias("node"), "leaves", "enters"
    ).agg(F.sum("weight").alias("weight"))
    conflicts = (col("leaves") == col("wanted")).cast("int") + (
        col("enters") == col("shard")
    ).cast("int")
    worst_case_gain = F.max("gain") - coalesce(F.sum(conflicts * col("weight")), lit(0))
    moves = (
        proposals.join(neighbour_moves, "node", "left")
        .groupBy("node", "size", "shard", "wanted")
        .agg(worst_case_gain.alias("gain"))
    )
    return moves.filter(col("gain") > 0)


def approve_moves(
    requests: Sequence[Row], loads: Sequence[int], limits: ShardLimits
) -> tuple[list[Row], list[int]]:
    """Return the buckets approved to move from `shard` to `wanted`, and the resulting shard loads.

    All requests start out approved so that full shards can swap. Incoming moves are then rejected, lowest `gain` per
    `size` first, while a shard has grown beyond the capacity, or beyond the floor if others cannot reach theirs.
    """
    new_loads = list(loads)
    incoming = [[] for _ in loads]
    for request in sorted(
        requests,
        key=lambda request: (-request["gain"] / max(request["size"], 1), request),
    ):
        incoming[request["wanted"]].append(request)
        new_loads[request["wanted"]] += request["size"]
        new_loads[request["shard"]] -= request["size"]
    max_shortfall = max(limits.filler, limits.shortfall(loads))
    while True:
        max_load = (
            limits.floor
            if limits.shortfall(new_loads) > max_shortfall
            else limits.capacity
        )
        if not (
            overloaded := [
                shard
                for shard, load in enumerate(new_loads)
                if load > max(max_load, loads[shard])
            ]
        ):
            return [request for approved in incoming for request in approved], new_loads
        rejected = incoming[max(overloaded, key=new_loads.__getitem__)].pop()
        new_loads[rejected["wanted"]] -= rejected["size"]
        new_loads[rejected["shard"]] += rejected["size"]


def _propagate_labels(
    graph: Graph,
    node_shards: DataFrame,
    loads: list[int],
    limits: ShardLimits,
    min_gain: float,
) -> tuple[DataFrame, list[int]]:
    """Move nodes until no moves are proposed, or two consecutive iterations each gain at most `min_gain` edges."""
    node_shards = checkpoint(node_shards)
    move_keys = ["shard", "wanted", "lot"]
    stalled_iterations = 0
    for iteration in count():
        proposals, (num_proposals,) = checkpoint_with_metrics(
            _propose_moves(graph, node_shards, iteration), F.count("*")
        )
        if not num_proposals:
            release_checkpoints(proposals)
            break
        bucket = _hash_bucket(
            max(1, 4 * _BUCKETS_PER_SHARD // len(loads)), "node", lit(iteration)
        )
        moves = checkpoint(
            _filter_conflicting_moves(graph, proposals, iteration).withColumn(
                "lot", bucket
            )
        )
        requests = (
            moves.groupBy(*move_keys)
            .agg(F.sum("size").alias("size"), F.sum("gain").alias("gain"))
            .collect()
        )
        approved, loads = approve_moves(requests, loads, limits)

        moved_nodes = moves.join(
            _create_bucket_lookup(node_shards.sparkSession, approved, *move_keys),
            move_keys,
        ).select("node", "wanted")
        updated_df = node_shards.join(moved_nodes, "node", "left").withColumn(
            "shard", coalesce("wanted", "shard")
        )
        node_shards, previous_df = checkpoint(updated_df.drop("wanted")), node_shards
        release_checkpoints(previous_df, proposals, moves)
        stalled_iterations = (
            stalled_iterations + 1
            if sum(request["gain"] for request in approved) <= min_gain
            else 0
        )
        if stalled_iterations == 2:
            break
    return node_shards, loads


def assign_shards(
    df: DataFrame,
    links: DataFrame,
    shards: int = NUM_SHARDS,
    slack: float = 0.01,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add a `shard` and a contiguous, 0-based `slot` within that shard to rows with a `doc_id` and a `size`.

    Aims to minimize the `links` (id pairs `a` and `b`) that cross shards. No move takes a shard further from the mean
    size than the fraction `slack`, and a component that would is split. Ties are broken by id hash. The search stops
    once iterations reduce the edge cut by at most the fraction `tolerance` of all links. `df` is read several times,
    so checkpoint it if it is expensive to compute.

    A null size counts as 0. Rows that share a linked id move together, and rows with a null id are unlinked. Links are
    deduplicated; self-loops and links to unknown or null ids are ignored. Existing `shard` and `slot` columns are
    replaced, other columns are preserved, and empty input returns no rows.
    """
    size = coalesce(col("size").cast("bigint"), lit(0))
    wrapped_df = df.drop("shard", "slot").select(
        "doc_id", size.alias("size"), struct("*").alias("row")
    )
    edges = links.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    graph = Graph.from_edges(edges.distinct().withColumn("weight", lit(1)))
    doc_sizes = wrapped_df.groupBy("doc_id").agg(F.sum("size").alias("size"))
    nodes = checkpoint(
        graph.nodes.select(col("name").alias("doc_id"), "node", "degree").join(
            doc_sizes, "doc_id"
        )
    )

    total_size, linked_size = (
        table.agg(F.sum("size")).first()[0] or 0 for table in (wrapped_df, nodes)
    )
    limits = ShardLimits(
        (1 + slack) * total_size / shards,
        (1 - slack) * total_size / shards,
        total_size - linked_size,
    )
    initial_state = _initial_assignment(graph, nodes, shards, limits)
    node_shards, loads = _propagate_labels(
        graph, *initial_state, limits, tolerance * graph.arcs.count() / 2
    )
    joined_df = checkpoint(
        lookup(wrapped_df, node_shards.select("doc_id", "shard"), ["doc_id"], "left")
    )
    unlinked_df, _ = _assign_to_least_loaded(
        joined_df.filter(col("shard").isNull()).drop("shard"), loads
    )
    assigned_df = joined_df.filter(col("shard").isNotNull()).unionByName(unlinked_df)
    indexed_df = with_contiguous_index(
        assigned_df, "slot", ["shard"], ["doc_id", "size"]
    )
    return indexed_df.select("row.*", col("shard").cast("int"), "slot")


def build_group_links(df: DataFrame, group_col: str) -> DataFrame:
    """Link each `doc_id` to the minimum id with the same `group_col` value, skipping null and single-row groups."""
    group_stats = df.groupBy(group_col).agg(
        F.min("doc_id").alias("b"), F.count("*").alias("members")
    )
    representatives = checkpoint(group_stats.filter(col("members") > 1).drop("members"))
    return lookup(
        df.select(group_col, col("doc_id").alias("a")), representatives, [group_col]
    ).select("a", "b")


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Assign documents to shards of similar byte size, co-locating identical texts. Null text is treated as empty."""
    content = coalesce("text", lit("")).cast("binary")
    documents = checkpoint(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (length(content).cast("bigint") + 1).alias("size"),
            crc32(content).alias("text_crc32"),
            unhex(md5(content)).alias("text_hash"),
        )
    )
    return assign_shards(
        documents.drop("text_hash"), build_group_links(documents, "text_hash"), shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
