"""Estimate daily values and their variances from totals measured over overlapping date ranges.

The estimates minimise the squared errors of the totals plus `stiffness` times the squared day-to-day differences. This
is a random walk observed through noisy sums, so a Kalman smoother solves it in time linear in the number of days,
regardless of run length. The state holds the last few daily values and the cumulative sum of the current long run. The
level has a diffuse prior: a constant is filtered alongside the data and fitted at the end. See Durbin and Koopman,
"Time Series Analysis by State Space Methods" (2012), sections 4.4, 5.7 and 6.4.

Spark collects each series into one row, bounded by its date range, and a task vectorises over series of similar length.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of days smoothed at once, summed over all series in a block. Each takes a few hundred bytes.
_DAYS_PER_BLOCK = 100_000
_RESULT_COLUMNS = ("estimate", "variance", "measurements")


class Measurements(NamedTuple):
    """Observed totals for a block of series, stored at their end day. Day is the first axis of every array.

    `seen[day, kind, series]` holds a total and its length in days, or zeros; kind 0 is the moving window, and kind 1 a
    long run. `continues` is 0 where a long run starts, and `covering` counts the totals that include each day.
    """

    seen: np.ndarray
    continues: np.ndarray
    covering: np.ndarray

    @classmethod
    def of(cls, totals: pa.ListArray, num_days: int) -> Self:
        """Build from each series' list of `first_day`, `last_day`, `total` and `kind`, with days as 0-based offsets."""
        series_ids = np.repeat(np.arange(len(totals)), totals.value_lengths())
        first, last, total, kind = (
            field.to_numpy() for field in totals.flatten().flatten()
        )
        observed = np.zeros((num_days, 2, len(totals), 2))
        continues = np.ones((num_days, len(totals)))
        observed[last, kind, series_ids] = np.column_stack([total, last - first + 1])
        continues[first[kind == 1], series_ids[kind == 1]] = 0
        coverage_deltas = np.zeros((num_days + 1, len(totals)), np.int32)
        np.add.at(coverage_deltas, (first, series_ids), 1)
        np.add.at(coverage_deltas, (last + 1, series_ids), -1)
        return cls(
            observed, continues, coverage_deltas[:-1].cumsum(axis=0, dtype=np.int32)
        )


class Smoother:
    """A Kalman smoother for totals over long runs and a moving window of `window` days."""

    def __init__(self, window: int, stiffness: float):
        self._shift = np.eye(window + 1, k=-1)
        self._shift[-1] = 0
        self._shift[[0, -1], 0] = 1
        self._step_variance = np.zeros_like(self._shift)
        self._step_variance[np.ix_([0, -1], [0, -1])] = 1 / stiffness
        self._gauges = np.array([[1.0] * window + [0], [0] * window + [1]])

    def _transition(self, continues: np.ndarray) -> np.ndarray:
        transition = np.tile(self._shift, (len(continues), 1, 1))
        transition[:, -1, -1] = continues
        return transition

    def _forward(
        self, measurements: Measurements
    ) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
        """Run the Kalman filter, yielding each day's prediction, its covariance with the state, and the updates."""
        shape = (measurements.seen.shape[2], len(self._shift))
        state = np.zeros((*shape, 2))
        covariance = np.zeros((*shape, shape[1]))
        for observed, continues in zip(measurements.seen, measurements.continues):
            transition = self._transition(continues)
            state = transition @ state
            covariance = (
                transition @ covariance @ transition.swapaxes(1, 2)
                + self._step_variance
            )
            predicted = (state[:, :1].copy(), covariance[:, :1].copy())
            updates = []
            for obs_vector, totals in zip(self._gauges, observed):
                if totals.any():
                    cross_cov = (covariance @ obs_vector)[:, :, None]
                    precision = (totals[:, 1, None, None] > 0) / (
                        obs_vector[None] @ cross_cov + 1
                    )
                    innovation = (totals - obs_vector @ state)[:, None]
                    gain = cross_cov * precision
                    state = state + gain * innovation
                    covariance = covariance - gain * cross_cov.swapaxes(1, 2)
                    updates.append((obs_vector, gain, precision, innovation))
            yield *predicted, updates

    def smooth(self, measurements: Measurements) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed estimates and their variances, indexed by day and series."""
        num_days, num_series = measurements.continues.shape
        dim = len(self._shift)
        means = np.empty((num_days, num_series, 2))
        variances = np.empty((num_days, num_series))
        score = np.zeros((num_series, dim, 2))
        information = np.zeros((num_series, dim, dim))
        level_sums = 0
        for day, (predicted, cross_cov, updates) in reversed(
            list(enumerate(self._forward(measurements)))
        ):
            for obs_vector, gain, precision, innovation in reversed(updates):
                i_kh = np.eye(dim) - gain * obs_vector
                score = (
                    obs_vector[:, None] * precision * innovation
                    + i_kh.swapaxes(1, 2) @ score
                )
                information = (
                    np.outer(obs_vector, obs_vector) * precision
                    + i_kh.swapaxes(1, 2) @ information @ i_kh
                )
                level_sums = (
                    level_sums + (precision * innovation * innovation[..., 1:])[:, 0]
                )
            means[day] = (predicted + cross_cov @ score)[:, 0]
            variances[day] = (
                cross_cov - cross_cov @ information @ cross_cov.swapaxes(1, 2)
            )[:, 0, 0]
            transition_t = self._transition(measurements.continues[day]).swapaxes(1, 2)
            score = transition_t @ score
            information = transition_t @ information @ transition_t.swapaxes(1, 2)
        (weighted_level, level_precision), level_coef = level_sums.T, 1 - means[..., 1]
        estimates = means[..., 0] + level_coef * weighted_level / level_precision
        return estimates, variances + level_coef**2 / level_precision


def smooth_batch(batch: pa.RecordBatch, smoother: Smoother) -> Iterator[pa.RecordBatch]:
    """Smooth a batch one block at a time, longest series first, yielding each `series` with its smoothed `days`."""
    batch = batch.sort_by([("length", "descending")])
    while len(batch):
        max_length = batch["length"][0].as_py()
        block = batch[: max(_DAYS_PER_BLOCK // max_length, 1)]
        measurements, lengths = (
            Measurements.of(block["totals"], max_length),
            block["length"].to_numpy(),
        )
        valid_mask = np.arange(max_length) < lengths[:, None]
        columns = [
            values.T[valid_mask]
            for values in (*smoother.smooth(measurements), measurements.covering)
        ]
        days = pa.ListArray.from_arrays(
            np.cumsum([0, *lengths]),
            pa.StructArray.from_arrays(columns, _RESULT_COLUMNS),
        )
        yield pa.record_batch({"series": block["series"], "days": days})
        batch = batch[len(block) :]


def _aggregate_spans(smoothed: DataFrame, keys: Sequence[str]) -> DataFrame:
    def with_estimate(span: Column) -> Column:
        first, last = (
            datediff(span[field], "series.origin") + 1
            for field in ("first_day", "last_day")
        )
        first = greatest(first, lit(1))
        estimates = F.slice("days.estimate", first, greatest(last - first + 1, lit(0)))
        total = aggregate(estimates, lit(0.0), lambda acc, x: acc + x)
        return span.withField("estimate", when(size(estimates) > 0, total))

    key_cols = [col("series")[key].alias(key) for key in keys]
    span_totals = smoothed.select(
        *key_cols, inline(transform("series.spans", with_estimate))
    )
    return span_totals.filter(col("estimate").isNotNull())


def smooth_totals(
    windows: DataFrame,
    runs: DataFrame,
    keys: Sequence[str],
    window: int,
    stiffness: float,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Return the `estimate`, `variance` and count of covering `measurements` per `day` in each series' measured range.

    `windows` has the `total` of the `window` days ending on `last_day`, at most one per series and day. `runs` has the
    `total` from `first_day` through `last_day`, and runs must not overlap within a series. Neither may contain nulls.

    If `spans` is given (keys, `first_day` and `last_day`), instead return each span that overlaps the measured range,
    with its summed `estimate`. Spans are joined to their series before smoothing to avoid shuffling daily values.
    """
    if window < 1 or stiffness <= 0:
        raise ValueError("window and stiffness must be positive")
    window_totals = windows.select(
        *keys, date_sub("last_day", window - 1), "last_day", "total", lit(0)
    )
    totals = runs.select(
        *keys, "first_day", "last_day", "total", lit(1).alias("kind")
    ).union(window_totals)

    def to_day_offsets(total: Column) -> Column:
        offsets = [
            datediff(total[field], "origin").alias(field)
            for field in ("first_day", "last_day")
        ]
        return struct(
            *offsets,
            total["total"].cast("double").alias("total"),
            total["kind"].alias("kind"),
        )

    totals_agg = collect_list(struct("first_day", "last_day", "total", "kind")).alias(
        "totals"
    )
    grouped = totals.groupBy(*keys).agg(
        F.min("first_day").alias("origin"), F.max("last_day").alias("end"), totals_agg
    )
    if spans is not None:
        spans_agg = collect_list(struct(*spans.drop(*keys).columns)).alias("spans")
        spans_by_series = (
            spans.dropna(subset=["first_day", "last_day"]).groupBy(*keys).agg(spans_agg)
        )
        grouped = grouped.join(spans_by_series.hint("merge"), list(keys))
    series = grouped.select(
        struct(*grouped.drop("end", "totals").columns).alias("series"),
        (datediff("end", "origin") + 1).alias("length"),
        transform("totals", to_day_offsets).alias("totals"),
    )

    def smooth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from smooth_batch(batch, Smoother(window, stiffness))

    days_schema = StructType.fromDDL(
        "days array<struct<estimate: double, variance: double, measurements: int>>"
    )
    smoothed = series.mapInArrow(
        smooth, StructType([series.schema["series"], *days_schema])
    )
    if spans is not None:
        return _aggregate_spans(smoothed, keys)
    by_day = smoothed.select("series.*", posexplode("days").alias("day_no", "smoothed"))
    return by_day.select(*keys, date_add("origin", "day_no").alias("day"), "smoothed.*")
