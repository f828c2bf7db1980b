"""Piecewise-constant segmentation of daily series, minimising squared error plus a penalty per segment.

Implements PELT from Killick et al., "Optimal Detection of Changepoints With a Linear Computational Cost" (2012). Spark
collects each series into one row, bounded in size by its date range, and a task vectorises over all series in a batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Costs within this tolerance are tied. Ties go to the segmentation whose last segment starts earliest.
TIE_TOLERANCE = 1e-9

# A candidate last segment: its running `mean`, its `cost` (the optimal cost before it plus its own squared error), and
# `last_chance`, the longest prefix of the series for which it can still be optimal.
_CANDIDATE_DTYPE = np.dtype(
    [
        ("series", int),
        ("start", int),
        ("mean", float),
        ("cost", float),
        ("last_chance", int),
    ]
)


def _create_candidates(
    series_ids: np.ndarray, start: int, costs: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    candidates = np.zeros(len(series_ids), _CANDIDATE_DTYPE)
    candidates["series"], candidates["start"] = series_ids, start
    candidates["cost"], candidates["last_chance"] = (
        costs[series_ids],
        lengths[series_ids],
    )
    return candidates


def _last_change_points(
    values: np.ndarray, offsets: np.ndarray, penalties: np.ndarray, min_size: int
) -> np.ndarray:
    """Return, for each point, the start of the last segment in the optimal segmentation of its series up to it."""
    lengths = np.diff(offsets)
    last_starts = np.zeros(len(values), int)
    active = _create_candidates(
        np.flatnonzero(lengths), 0, np.zeros(len(lengths)), lengths
    )
    for end in range(1, lengths.max(initial=0) + 1):
        series_ids, start, mean, cost, max_end = (
            active[name] for name in _CANDIDATE_DTYPE.names
        )
        index = offsets[series_ids] + end - 1
        delta = values[index] - mean
        mean += delta / (end - start)
        cost += delta * (values[index] - mean)

        is_long_enough = end - start >= min_size
        min_cost = np.full(len(lengths), np.inf)
        np.minimum.at(min_cost, series_ids[is_long_enough], cost[is_long_enough])
        is_optimal = is_long_enough & (cost <= min_cost[series_ids] + TIE_TOLERANCE)
        last_starts[index[is_optimal]] = end
        np.minimum.at(last_starts, index[is_optimal], start[is_optimal])

        # Prune candidates that already cost more than splitting here, but only once the new segment reaches min_size.
        split_cost = min_cost + penalties
        np.minimum(
            max_end,
            end + min_size - 1,
            out=max_end,
            where=cost > split_cost[series_ids] + TIE_TOLERANCE,
        )
        splittable_ids = np.flatnonzero(
            np.isfinite(split_cost) & (lengths >= end + min_size)
        )
        active = np.concatenate(
            [
                active[max_end > end],
                _create_candidates(splittable_ids, end, split_cost, lengths),
            ]
        )
    return last_starts


def find_segment_starts(
    series: pa.ListArray, penalties: np.ndarray, min_size: int
) -> pa.ListArray:
    """Return the 0-based start indices of the segments in each series' optimal segmentation."""
    values = series.flatten().to_numpy()
    offsets = series.offsets.to_numpy() - series.offsets[0].as_py()
    last_starts = _last_change_points(values, offsets, penalties, min_size)
    starts = np.full(len(values), -1, np.int32)
    series_offsets = offsets[:-1]
    remaining = np.diff(offsets)
    while remaining.any():
        series_offsets = series_offsets[remaining > 0]
        remaining = remaining[remaining > 0]
        remaining = last_starts[series_offsets + remaining - 1]
        starts[series_offsets + remaining] = remaining
    start_indices = np.flatnonzero(starts >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(start_indices, offsets), starts[start_indices]
    )


def detect_level_segments(
    points: DataFrame, keys: Sequence[str], penalty: Column, min_size: int
) -> DataFrame:
    """Return each segment's `first_date`, `last_date`, `points`, mean `level` and `level_change` from the previous one.

    `points` must have at most one `value` per key and `day`, and no nulls. `penalty` may depend on the keys. A segment
    has at least `min_size` points, unless the whole series is shorter.
    """
    if min_size < 1:
        raise ValueError(f"a stretch needs at least one point, not {min_size}")

    @arrow_udf("array<int>")
    def segment_starts_udf(series: pa.Array, penalties: pa.Array) -> pa.Array:
        return find_segment_starts(series, penalties.to_numpy(), min_size)

    def build_segment(start: Column, index: Column) -> Column:
        size = coalesce(get("starts", index + 1), F.size("days")) - start
        total = aggregate(
            F.slice("values", start + 1, size), lit(0.0), lambda acc, x: acc + x
        )
        return struct(
            get("days", start).alias("first_date"),
            get("days", start + size - 1).alias("last_date"),
            size.cast("bigint").alias("points"),
            (total / size).alias("level"),
        )

    level_change = col("stretch.level") - get("stretches", col("number") - 1)["level"]
    return (
        points.groupBy(*keys)
        .agg(sort_array(collect_list(struct("day", "value"))).alias("series"))
        .select(
            *keys, col("series.day").alias("days"), col("series.value").alias("values")
        )
        .withColumn("starts", segment_starts_udf("values", penalty.cast("double")))
        .select(*keys, transform("starts", build_segment).alias("stretches"))
        .select("*", posexplode_outer("stretches").alias("number", "stretch"))
        .select(*keys, "stretch.*", level_change.alias("level_change"))
    )
