"""Skew-tolerant sessionization and interval overlap joins on integer timestamps.

Spark's built-in session window and a keyed range join both send all rows of a key to one task. These operators
avoid that by bucketing time into fixed-width slots and adding the slot to the key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from shelfspark.operators.joins import lookup
from shelfspark.scratch import checkpoint

SLOTS_PER_BLOCK = 4096


def _slot_start(time_col: Column | str, width: int) -> Column:
    time_col = col(time_col) if isinstance(time_col, str) else time_col
    return time_col - pmod(time_col, lit(width))


def _merge_adjacent_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Merge disjoint intervals where one starts at most `gap` after the previous one ends."""
    window = Window.partitionBy(*keys).orderBy("start")
    is_within_gap = col("start") - lag("end").over(window) <= gap
    with_boundaries = intervals.withColumn(
        "opens", when(is_within_gap, None).otherwise(col("start"))
    )
    with_merged_start = with_boundaries.withColumn("start", F.max("opens").over(window))
    return with_merged_start.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    slots_per_block: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    """Return the `start` and `end` of each key's sessions: maximal runs of consecutive events at most `gap` apart.

    Events in a slot of width `gap` always share a session, so they are reduced to one interval before any shuffle.
    Slots are then merged within blocks, and only sessions near a block boundary are merged across blocks.
    """
    if gap < 0:
        raise ValueError(f"gap must not be negative, not {gap}")
    slot_width = max(gap, 1)
    start = col("start")
    end = col("end")
    block_width = slot_width * slots_per_block
    slot_intervals = events.groupBy(*keys, _slot_start(time_col, slot_width)).agg(
        F.min(time_col).alias("start"), F.max(time_col).alias("end")
    )
    block_sessions = checkpoint(
        _merge_adjacent_intervals(
            slot_intervals.withColumn("block", _slot_start(start, block_width)),
            [*keys, "block"],
            gap,
        )
    )
    is_near_boundary = (start - gap < col("block")) | (
        end + gap >= col("block") + block_width
    )
    return (
        block_sessions.filter(~is_near_boundary)
        .drop("block")
        .unionByName(
            _merge_adjacent_intervals(
                block_sessions.filter(is_near_boundary), keys, gap
            )
        )
    )


def overlap_join(
    rows: DataFrame, spans: DataFrame, keys: Sequence[str], slot: int
) -> DataFrame:
    """Join `rows` to `spans` on `keys` where the row's interval [`first`, `last`] overlaps the span's interval
    [`start`, `end`]. All bounds are inclusive.

    Both sides are exploded into slots of width `slot`, and a pair is kept only in the slot where its overlap starts.
    A width close to the typical interval length keeps both row replication and the number of comparisons low.
    """

    def explode_slots(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
        slot_starts = sequence(
            _slot_start(start_col, slot),
            _slot_start(end_col, slot),
            lit(slot).cast("bigint"),
        )
        return intervals.withColumn("_slot", explode(slot_starts))

    candidates = lookup(
        explode_slots(rows, "first", "last"),
        checkpoint(explode_slots(spans, "start", "end")),
        [*keys, "_slot"],
    )
    overlap_start = greatest("first", "start")
    overlap_end = least("last", "end")
    return candidates.filter(
        (overlap_start <= overlap_end)
        & (_slot_start(overlap_start, slot) == col("_slot"))
    ).drop("_slot")
