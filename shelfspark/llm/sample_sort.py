"""Exact global ranks using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each task sorts its partition into a run. Splitters are chosen from evenly spaced samples of all runs and divide each
run into segments. Segments in the same key range are shuffled to one range partition (`part`) and merged. A row's rank
is the row count of all earlier partitions plus its position in its own.

Keys are unique because each ends with its row id. A partition therefore gets at most about twice the average row
count, regardless of skew or ties. The sort shuffles only keys; ranks are joined back to the rows afterwards.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfspark.llm.batches import get_bytes_and_offsets, split_at_offsets
from shelfspark.scratch import checkpoint, checkpoint_with_metrics
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_PARTITION = 1 << 19

# monotonically_increasing_id() puts the partition id in the upper bits and the row index in this many lower bits.
_ROW_INDEX_BITS = 33
# Sample at most every fourth row, so that the recursive sort of the samples terminates quickly.
_MIN_STRIDE = 4


class SortedRuns(NamedTuple):
    """A table of `row`, `row_no` and a unique `key` of `width` bytes, along with its row and run counts."""

    table: DataFrame
    width: int
    rows: int
    runs: int


def _to_big_endian(column: Column) -> Column:
    return unhex(lpad(F.hex(column), 16, "0"))


def sort_key(*columns: Column) -> Column:
    """Encode integer columns as a fixed-width binary key that sorts by each in turn, ascending with nulls last."""
    key_parts = []
    for column in columns:
        unsigned = coalesce(column.cast("bigint"), lit(0)).bitwiseXOR(lit(-(1 << 63)))
        key_parts += [
            when(column.isNull(), lit(b"\x01")).otherwise(lit(b"\x00")),
            _to_big_endian(unsigned),
        ]
    return concat(*key_parts)


def _key_array(keys: pa.Array, width: int) -> np.ndarray:
    return get_bytes_and_offsets(keys)[0].view(f"S{width}")


def build_sorted_runs(df: DataFrame, key: Column) -> SortedRuns:
    """Sort each partition by a `sort_key`, without a shuffle, and checkpoint the runs for reuse."""
    sorted_df = df.select(
        key.alias("key"), struct("*").alias("row")
    ).sortWithinPartitions("key")
    indexed_df = sorted_df.withColumn("row_no", monotonically_increasing_id())
    runs_df, metrics = checkpoint_with_metrics(
        indexed_df.withColumn("key", concat("key", _to_big_endian(col("row_no")))),
        coalesce(F.max(length("key")), lit(8)),
        count("*"),
        count_if(col("row_no") % (1 << _ROW_INDEX_BITS) == 0),
    )
    return SortedRuns(runs_df, *metrics)


def select_splitters(
    runs: SortedRuns, num_partitions: int, rows_per_part: int
) -> np.ndarray:
    """Select up to `num_partitions - 1` ascending splitters, evenly spaced among the sampled keys.

    Each run contributes about `num_partitions` evenly spaced samples. If the total exceeds `rows_per_part`, the
    samples are ranked recursively and downsampled before being collected to the driver.
    """
    stride = max(runs.rows // max(num_partitions * runs.runs, 1), _MIN_STRIDE)
    # Stagger the start offset per run; otherwise samples from runs with similar values would cluster.
    run_id = shiftright("row_no", _ROW_INDEX_BITS)
    row_idx = col("row_no") % (1 << _ROW_INDEX_BITS)
    samples = runs.table.filter(
        row_idx % stride == pmod(xxhash64(run_id), lit(stride))
    ).select("key")
    if runs.rows // stride > rows_per_part:
        spacing = max(runs.rows // stride // (_MIN_STRIDE * num_partitions), 1)
        samples = with_ranks(samples, col("key"), rows_per_part=rows_per_part).filter(
            col("rank") % spacing == 0
        )
    keys = np.sort(
        _key_array(samples.select("key").toArrow()["key"].combine_chunks(), runs.width)
    )
    return (
        keys[np.unique(np.arange(1, num_partitions) * len(keys) // num_partitions)]
        if len(keys)
        else keys
    )


def split_runs(runs: SortedRuns, splitters: np.ndarray) -> DataFrame:
    """Split the runs into segments, each with its target `part`, its `size` and its concatenated sorted `keys`."""
    broadcast_splitters = runs.table.sparkSession.sparkContext.broadcast(splitters)
    width = runs.width

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _key_array(batch["key"], width)
            partition_ids = np.searchsorted(broadcast_splitters.value, keys)
            # A batch may contain several runs; a decreasing key marks the start of the next one.
            breaks = (
                np.flatnonzero(
                    (partition_ids[1:] != partition_ids[:-1]) | (keys[1:] < keys[:-1])
                )
                + 1
            )
            bounds = np.concatenate([[0], breaks, [len(keys)]])
            packed_keys = split_at_offsets(keys.view(np.uint8), bounds * width).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {
                    "part": partition_ids[bounds[:-1]],
                    "size": np.diff(bounds),
                    "keys": packed_keys,
                }
            )

    return runs.table.select("key").mapInArrow(
        split_batches, "part bigint, size bigint, keys binary"
    )


def merged(segments: Sequence[np.ndarray]) -> np.ndarray:
    """Merge sorted arrays into one, pairwise in a balanced tree."""
    queue = deque(segments)
    while len(queue) > 1:
        left, right = queue.popleft(), queue.popleft()
        queue.append(np.insert(left, np.searchsorted(left, right), right))
    return queue[0]


def with_ranks(
    df: DataFrame,
    key: Column,
    limit: int | None = None,
    rows_per_part: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Add a 1-based `rank` column in ascending order of a `sort_key`. Ranks above `limit` are null.

    Ties get consecutive ranks in unspecified order. An existing `rank` column is replaced, and empty input returns no
    rows. `rows_per_part` controls the memory used per merge and does not affect the ranks.
    """
    runs = build_sorted_runs(df, key)
    num_partitions = max(
        -(-runs.rows // rows_per_part), df.sparkSession.sparkContext.defaultParallelism
    )
    segments = checkpoint(
        split_runs(runs, select_splitters(runs, num_partitions, rows_per_part))
    )
    sizes = np.zeros(num_partitions, np.int64)
    for partition_id, size in segments.groupBy("part").sum("size").collect():
        sizes[partition_id] = size
    rank_offsets = np.cumsum(sizes) - sizes
    width = runs.width
    max_rank = runs.rows if limit is None else limit

    def rank_partition(partition: pa.Table) -> pa.Table:
        offset = rank_offsets[partition["part"][0].as_py()]
        keys = merged(
            [np.frombuffer(keys, f"S{width}") for keys in partition["keys"].to_pylist()]
        )[: max_rank - offset]
        row_ids = (
            keys.view(np.uint8).reshape(-1, width)[:, -8:].copy().view(">i8").ravel()
        )
        return pa.table(
            {
                "row_no": row_ids.astype(np.int64),
                "rank": offset + 1 + np.arange(len(keys)),
            }
        )

    segments_in_limit = segments.filter(
        col("part") < int(np.searchsorted(rank_offsets, max_rank))
    )
    ranks = segments_in_limit.groupBy("part").applyInArrow(
        rank_partition, "row_no bigint, rank bigint"
    )
    ranked_row = col("row").withField("rank", col("rank"))
    return (
        runs.table.join(ranks, "row_no", "left")
        .select(ranked_row.alias("row"))
        .select("row.*")
    )
