"""Exact item co-occurrence counts for sets of any size, without materialising a row per set and pair.

For groups of small sets, each task multiplies its partition of the set-by-item matrix with itself and emits only
partial sums, packed as lists of each item's partners (co-occurring items), which Spark shuffles by item. The cost is
quadratic in set size, so a group with a large set contributes only pairs that can reach the minimum count:

* pairs of *common* items, which occur in enough such groups to reach it from those alone, are aggregated the same
  way, but each group is split into stripes by the pair's first item and distributed across the cluster;
* a pair with a *rare* item can only reach it by also occurring in a small set, so pairs from the small sets are
  looked up in the few large sets that contain the rare item.
"""

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from shelfspark.operators.joins import lookup
from shelfspark.operators.sizing import get_shuffle_partitions
from shelfspark.scratch import checkpoint
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

SMALL_SET_THRESHOLD = 512

# Batch sizes that bound a task's memory: input bytes aggregated, pairs sorted and rows merged at a time.
_BYTES_PER_PRODUCT = 16 << 20
_PAIRS_PER_SORT = 1 << 18
_ROWS_PER_MERGE = 2_500

# An item's partners are hashed into buckets (`piece`) and packed several per row in bucket order. Partitioning by
# bucket range spreads a hot item across tasks, and the ordering lets a task finalise one bucket at a time.
_PIECES = 1 << 16
_PIECES_PER_RANGE = 1 << 13
_PARTNERS_PER_ROW = 32

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

_SET_COLUMNS = ["group_id", "copies", "set_no", "score"]
_SUM_COLUMNS = ["together", "sets", "score"]


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def _hash_items(items: pa.Array | pa.ChunkedArray) -> np.ndarray:
    item_bytes = (
        items.cast(pa.string()).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(zlib.crc32, item_bytes), np.uint32, len(item_bytes))


def _split_occurrences(
    codes: np.ndarray, group_indices: np.ndarray, partner_counts: np.ndarray
) -> list[np.ndarray]:
    """Sort the occurrences that have partners by item and group, and split them into chunks that share few pairs."""
    indices = np.argsort(codes, kind="stable").astype(np.int32)
    indices = indices[partner_counts[indices] > 0]
    boundaries = np.arange(len(indices) + 1, dtype=np.int32)[
        np.append(_change_mask(codes[indices], group_indices[indices]), True)
    ]
    target_offsets = np.searchsorted(
        np.cumsum(partner_counts[indices]),
        np.arange(0, partner_counts.sum(), _PAIRS_PER_SORT),
    )
    split_offsets = np.union1d(
        boundaries[np.searchsorted(boundaries, target_offsets.astype(np.int32))],
        [len(indices)],
    )
    return [indices[start:end] for start, end in pairwise(split_offsets)]


def _pack_pair_sums(
    items: pa.Array,
    a: np.ndarray,
    b: np.ndarray,
    piece: np.ndarray,
    sums: list[np.ndarray],
) -> pa.RecordBatch:
    """Pack pairs into rows of item `a`, binary `partners` and `sums` from one bucket range, and the first `piece`.

    Spark copies a binary value in one operation, whereas each array element would cost nearly as much as a row.
    """
    sort_keys = a.astype(np.int64) * _PIECES + piece
    order = np.argsort(sort_keys)
    row_starts = np.flatnonzero(
        _change_mask(
            sort_keys[order] // _PIECES_PER_RANGE,
            np.arange(len(order)) // _PARTNERS_PER_ROW,
        )
    )
    offsets = np.append(row_starts, len(order)).astype(np.int32)
    sorted_sums = np.column_stack(sums).take(order, axis=0)
    partner_lists = pa.ListArray.from_arrays(
        offsets, items.take(b[order]).cast(pa.string()).cast(pa.binary())
    )
    buffers = [
        None,
        pa.py_buffer(offsets * sorted_sums[0].nbytes),
        pa.py_buffer(sorted_sums),
    ]
    packed = [
        pc.binary_join(partner_lists, _SEPARATOR),
        pa.Array.from_buffers(pa.binary(), len(row_starts), buffers),
    ]
    a, piece = np.divmod(sort_keys[order[row_starts]], _PIECES)
    return pa.record_batch(
        [items.take(a), piece, *packed], ["a", "piece", "partners", "sums"]
    )


def _unpack_pair_sums(batch: pa.RecordBatch) -> pa.Table:
    partner_lists = pc.split_pattern(batch["partners"], _SEPARATOR)
    items = batch["a"].take(partner_lists.value_parent_indices())
    partners = partner_lists.flatten().cast(pa.string()).cast(batch["a"].type)
    sums = np.frombuffer(b"".join(batch["sums"].to_pylist()), np.int64).reshape(
        -1, len(_SUM_COLUMNS)
    )
    return pa.table([items, partners, *sums.T], ["a", "b", *_SUM_COLUMNS])


def _compute_cooccurrences(groups: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield packed partial sums per pair. Each item in a row's stripe is paired with the later items in its set."""
    sets = groups["sets"].flatten()
    items = sets.field("items").flatten().dictionary_encode()
    codes = items.indices.to_numpy()
    set_sizes = sets.field("items").value_lengths().to_numpy()
    hashes = _hash_items(items.dictionary)

    # Set index, group index and partner count for each item occurrence. Only these, at four bytes each, are kept
    # in memory for all occurrences; everything else is computed one chunk at a time.
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), set_sizes)
    group_indices = np.repeat(
        np.arange(len(groups), dtype=np.int32), groups["sets"].value_lengths()
    )[set_indices]
    partner_counts = np.cumsum(set_sizes, dtype=np.int32)[set_indices] - np.arange(
        1, len(codes) + 1, dtype=np.int32
    )
    stripe, num_stripes = (
        groups[name].to_numpy().astype(np.uint32) for name in ("stripe", "stripes")
    )
    partner_counts *= (
        hashes[codes] % num_stripes[group_indices] == stripe[group_indices]
    )

    for chunk in _split_occurrences(codes, group_indices, partner_counts):
        chunk_codes = codes[chunk]
        chunk_groups = group_indices[chunk]
        chunk_counts = partner_counts[chunk]
        weights = groups["copies"].to_numpy()[chunk_groups]
        weighted_scores = sets.field("score").to_numpy()[set_indices[chunk]] * weights
        left_indices = np.repeat(np.arange(len(chunk)), chunk_counts)
        right_indices = (
            np.arange(len(left_indices))
            + (chunk + 1 + chunk_counts - np.cumsum(chunk_counts))[left_indices]
        )
        # Sort by partner, then occurrence, so that equal pairs are contiguous, as are equal groups within each pair.
        sort_keys = np.sort(codes[right_indices].astype(np.int64) << 32 | left_indices)
        partner_codes, left_indices = sort_keys >> 32, sort_keys & 0xFFFFFFFF
        is_new_pair = _change_mask(partner_codes, chunk_codes[left_indices])
        distinct_group_weights = weights[left_indices] * (
            is_new_pair | _change_mask(chunk_groups[left_indices])
        )
        pair_starts = np.flatnonzero(is_new_pair)
        sums = [
            np.add.reduceat(values, pair_starts)
            for values in (
                distinct_group_weights,
                weights[left_indices],
                weighted_scores[left_indices],
            )
        ]
        yield _pack_pair_sums(
            items.dictionary,
            chunk_codes[left_indices[pair_starts]],
            partner_codes[pair_starts],
            hashes[partner_codes[pair_starts]] % _PIECES,
            sums,
        )


def _head_by_bytes(batch: pa.RecordBatch, target_bytes: int) -> pa.RecordBatch:
    """Return the shortest prefix of at least `target_bytes`, or the whole batch if it is smaller.

    Sizes are measured rather than estimated, since long strings can cluster in consecutive rows.
    """
    return batch[
        : bisect_left(
            range(len(batch)),
            target_bytes,
            lo=1,
            key=lambda num_rows: batch[:num_rows].nbytes,
        )
    ]


def _sum_partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, remaining_bytes = [], _BYTES_PER_PRODUCT
    for batch in batches:
        while len(batch):
            buffered.append(_head_by_bytes(batch, remaining_bytes))
            batch = batch[len(buffered[-1]) :]
            remaining_bytes = remaining_bytes - buffered[-1].nbytes
            if remaining_bytes <= 0:
                sums = _compute_cooccurrences(pa.concat_batches(buffered))
                buffered = []
                remaining_bytes = _BYTES_PER_PRODUCT
                yield from sums
    if buffered:
        yield from _compute_cooccurrences(pa.concat_batches(buffered))


def _merge_partition_sums(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Merge packed rows, sorted by `a` and `piece`, into one row per pair that reaches `min_count`.

    Only a batch's last item can continue into the next batch, and only from the last row's bucket onwards. So about
    one packed row per chunk is carried over, regardless of how many partners the item has.
    """

    def filter_frequent_pairs(sums: pa.Table) -> list[pa.RecordBatch]:
        return sums.filter(pc.greater_equal(sums["together"], min_count)).to_batches()

    keys, pending_sums = ["a", "b"], []
    slices = (
        input_batch.slice(start, _ROWS_PER_MERGE)
        for input_batch in batches
        for start in range(0, len(input_batch), _ROWS_PER_MERGE)
    )
    for batch in slices:
        by_pair = pa.concat_tables([*pending_sums, _unpack_pair_sums(batch)]).group_by(
            keys, use_threads=False
        )
        sums = by_pair.aggregate(
            [(name, "sum") for name in _SUM_COLUMNS]
        ).rename_columns([*keys, *_SUM_COLUMNS])
        last_item_indices = np.flatnonzero(pc.equal(sums["a"], batch["a"][-1]))
        is_pending = np.zeros(len(sums), bool)
        is_pending[last_item_indices] = (
            _hash_items(sums["b"].take(last_item_indices)) % _PIECES
            >= batch["piece"][-1].as_py()
        )
        pending_sums = [sums.filter(is_pending)]
        yield from filter_frequent_pairs(sums.filter(~is_pending))
    for sums in pending_sums:
        yield from filter_frequent_pairs(sums)


def _aggregate_pairs(groups: DataFrame, min_count: int = 0) -> DataFrame:
    """Aggregate counts and scores for the pairs that occur in at least `min_count` groups."""
    item_type = (
        groups.schema["sets"]
        .dataType.elementType["items"]
        .dataType.elementType.simpleString()
    )
    schema = f"a {item_type}, b {item_type}, together bigint, sets bigint, score bigint"
    return (
        groups.select("copies", "sets", "stripe", "stripes")
        .mapInArrow(
            _sum_partition_pairs,
            f"a {item_type}, piece bigint, partners binary, sums binary",
        )
        .repartition("a", floor(col("piece") / _PIECES_PER_RANGE))
        .sortWithinPartitions("a", "piece")
        .mapInArrow(partial(_merge_partition_sums, min_count=min_count), schema)
    )


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    # Pairs are already combined within each task, so repartition first to skip a redundant map-side aggregation.
    return (
        partial_sums.repartition("a", "b")
        .groupBy("a", "b")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
    )


def _explode_set_members(
    groups: DataFrame, min_count: int, small_set: int
) -> DataFrame:
    """Return one row per set and `item` with an `is_common` flag. Rare items in small sets also get the set's items."""
    group_items = groups.select(
        "copies", explode(array_distinct(flatten("sets.items"))).alias("item")
    )
    item_flags = checkpoint(
        group_items.groupBy("item").agg(
            (F.sum("copies") >= min_count).alias("is_common")
        )
    )
    sets = groups.select(
        "group_id", "copies", posexplode("sets").alias("set_no", "set")
    ).select("*", "set.*")
    sets = sets.withColumn(
        "small_items", when(size("items") <= small_set, col("items"))
    )
    members = lookup(
        sets.select(*_SET_COLUMNS, "small_items", explode("items").alias("item")),
        item_flags,
        ["item"],
    )
    return checkpoint(
        members.withColumn("small_items", when(~col("is_common"), col("small_items")))
    )


def _common_pair_sums(members: DataFrame, items_per_stripe: int) -> DataFrame:
    striped_groups = (
        members.filter("is_common")
        .groupBy(*_SET_COLUMNS)
        .agg(sort_array(collect_list("item")).alias("items"))
        .groupBy("group_id", "copies")
        .agg(
            collect_list(struct("items", "score")).alias("sets"),
            ceil(F.max(size("items")) / items_per_stripe).alias("stripes"),
        )
        .withColumn("stripe", explode(sequence(lit(0), col("stripes") - 1)))
    )
    # Stripes are small but expensive to process, so the partition count must not be derived from the data size.
    return _aggregate_pairs(
        striped_groups.repartition(
            get_shuffle_partitions(members.sparkSession), "group_id", "stripe"
        )
    )


def _rare_pair_sums(members: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
    rare_members = members.filter(~col("is_common"))
    probe_cols = [*_SET_COLUMNS, "item", "partner"]
    symmetric_pairs = candidate_pairs.select(
        stack(lit(2), "a", "b", "b", "a").alias("item", "partner")
    )
    large_set_candidates = lookup(
        symmetric_pairs, rare_members.filter(col("small_items").isNull()), ["item"]
    ).select(*probe_cols)
    small_set_candidates = rare_members.withColumn(
        "partner", explode("small_items")
    ).select(*probe_cols)
    return (
        large_set_candidates.union(small_set_candidates)
        .join(members.withColumnRenamed("item", "partner"), [*_SET_COLUMNS, "partner"])
        .filter(col("is_common") | (col("item") < col("partner")))
        .groupBy(least("item", "partner"), greatest("item", "partner"), "group_id")
        .agg(F.max("copies"), F.sum("copies"), F.sum(col("score") * col("copies")))
        .drop("group_id")
    )


def prepare_groups(groups: DataFrame) -> DataFrame:
    """Add the size of each group's `largest_set` and checkpoint the result as input for `count_pairs`.

    Each row needs a `group_id`, the number of `copies` it represents, and `sets`: an array of structs with sorted,
    distinct `items` (strings or integers) and an integer `score`. None of these may contain nulls. Other columns
    are passed through.
    """
    set_sizes = transform("sets", lambda item_set: size(item_set["items"]))
    return checkpoint(
        groups.withColumn("largest_set", coalesce(array_max(set_sizes), lit(0)))
    )


def count_pairs(
    groups: DataFrame, min_count: int, small_set: int = SMALL_SET_THRESHOLD
) -> DataFrame:
    """Return the item pairs `a` < `b` that co-occur in a set in at least `min_count` of the prepared `groups`.

    `together` is the number of groups containing the pair, and `mean_score` the mean score of the sets containing it.
    """
    has_large_set = col("largest_set") > small_set
    small_groups = groups.filter(~has_large_set).withColumns(
        {"stripe": lit(0), "stripes": lit(1)}
    )
    if groups.filter(has_large_set).isEmpty():
        sums = _aggregate_pairs(small_groups, min_count)
    else:
        small_group_sums = checkpoint(_aggregate_pairs(small_groups))
        members = _explode_set_members(
            groups.filter(has_large_set), min_count, small_set
        )
        common_sums = _common_pair_sums(members, items_per_stripe=max(small_set, 1))
        sums = _merge_partial_sums(
            small_group_sums.union(common_sums).union(
                _rare_pair_sums(members, small_group_sums)
            )
        )
    mean_score = col("score") / col("sets")
    return sums.filter(col("together") >= min_count).select(
        "a", "b", "together", mean_score.alias("mean_score")
    )
