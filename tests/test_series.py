"""Test change point detection against unpruned and brute-force searches, and daily sales against a dense solve."""

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.analysis.daily_sales import (
    counter_fill_accuracy,
    daily_sales_estimates,
    cross_validate_growth,
)
from shelfspark.analysis.level_changes import lasting_level_changes
from shelfspark.functions.shop import SERIES_KEY
from shelfspark.operators.segmentation import TIE_TOLERANCE, find_segment_starts
from tests.support.by_hand import COUNTER_COLUMNS, group_rows
from tests.support.plans import capture_plan_activity
from tests.support.tables import assert_same_rows, make_df, collect_tuples, write_tables


def error(values):
    mean = fmean(values)
    return sum((value - mean) ** 2 for value in values)


def brute_force_segment_starts(values, penalty, min_length):
    splits = [
        (0, *breakpoints)
        for count in range(len(values))
        for breakpoints in combinations(range(1, len(values)), count)
    ]
    costs = {}
    for starts in splits:
        segments = [
            values[start:end] for start, end in pairwise([*starts, len(values)])
        ]
        if len(starts) == 1 or min(map(len, segments)) >= min_length:
            costs[starts] = sum(error(segment) + penalty for segment in segments)
    min_cost = min(costs.values(), default=0)
    return list(
        min(
            (starts for starts in costs if costs[starts] <= min_cost + TIE_TOLERANCE),
            key=lambda s: s[::-1],
            default=(),
        )
    )


def unpruned_segment_starts(values, penalty):
    best = {0: (0.0, [])}
    for end in range(3, len(values) + 1):
        candidates = [
            (cost + error(values[s:end]), [*starts, s])
            for s, (cost, starts) in best.items()
            if s <= end - 3
        ]
        min_cost = min(cost for cost, _ in candidates)
        best[end] = (
            min_cost + penalty,
            next(
                starts
                for cost, starts in candidates
                if cost <= min_cost + TIE_TOLERANCE
            ),
        )
    return best.get(len(values), (0, [0]))[1]


def get_daily_max_values(readings, counter):
    """Return the counter's maximum non-negative value for each date, in date order."""
    valid = [
        (row["crawling_date"], row[counter])
        for row in readings
        if row[counter] is not None and row[counter] >= 0
    ]
    return dict(sorted(valid))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.lists(st.sampled_from([0.0, 1.0, 2.0, 7.5]), max_size=10), max_size=4),
    st.sampled_from([0.0, 0.5, 1.5, 6.0]),
    st.integers(1, 4),
)
def test_pruned_search_matches_brute_force_including_tie_breaks(
    series, penalty, min_length
):
    actual = find_segment_starts(
        pa.array([[9.0], *series])[1:], np.full(len(series), penalty), min_length
    )
    assert actual.to_pylist() == [
        brute_force_segment_starts(values, penalty, min_length) for values in series
    ]


def test_level_changes_match_unpruned_search(spark, data_dir, tables):
    sequences = defaultdict(dict)
    for row in sorted(
        tables["price_history"],
        key=lambda row: (row["price_date"], -(row["lowest_price"] or 0)),
    ):
        if (row["lowest_price"] or 0) > 0:
            sequences["price", row["prd_id"], "", ""][row["price_date"]] = math.log(
                row["lowest_price"]
            )
    for series_key, rows in group_rows(tables["sales_counters"], *SERIES_KEY).items():
        for day, units in get_daily_max_values(rows, "sales_3days").items():
            sequences["sales", *series_key][day] = math.log1p(units)
    expected = []
    for key, points in sequences.items():
        days = list(points)
        values = list(points.values())
        previous_level = None
        for start, end in pairwise(
            [
                *unpruned_segment_starts(values, 0.02 if key[0] == "price" else 1),
                len(values),
            ]
        ):
            level = fmean(values[start:end])
            segment = {
                "first_date": days[start],
                "last_date": days[end - 1],
                "points": end - start,
                "level": level,
            }
            change = None if previous_level is None else level - previous_level
            previous_level = level
            expected.append(
                {
                    **dict(zip(["measure", *SERIES_KEY], key)),
                    **segment,
                    "level_change": change,
                }
            )
    assert_same_rows(lasting_level_changes(spark, data_dir), expected)


def reference_dense_solve(readings):
    """Return the estimate, variance and number of covering measurements for each day in the measured range."""
    recent, cumulative = (
        get_daily_max_values(readings, counter) for counter in COUNTER_COLUMNS
    )
    measurements = [
        (day - timedelta(days=2), day, units) for day, units in recent.items()
    ]
    for (previous_date, previous_total), (current_date, current_total) in pairwise(
        cumulative.items()
    ):
        measurements += [
            (
                previous_date + timedelta(days=1),
                current_date,
                current_total - previous_total,
            )
        ] * (current_total >= previous_total)
    if not measurements:
        return {}
    start_dates, end_dates, totals = zip(*measurements)
    days = [
        min(start_dates) + timedelta(days=offset)
        for offset in range((max(end_dates) - min(start_dates)).days + 1)
    ]
    design_matrix = np.array(
        [[start <= day <= end for day in days] for start, end, _ in measurements], float
    )
    difference_matrix = np.diff(np.eye(len(days)), axis=0)
    covariance = np.linalg.inv(
        design_matrix.T @ design_matrix + 10 * difference_matrix.T @ difference_matrix
    )
    estimates = covariance @ design_matrix.T @ np.array(totals, float)
    return dict(
        zip(days, zip(estimates, np.diag(covariance), design_matrix.sum(axis=0)))
    )


def assert_matches_dense_solve(spark, data_dir, readings):
    expected = sorted(
        (*series_key, day, max(value, 0), variance, measurement_count)
        for series_key, rows in group_rows(readings, *SERIES_KEY).items()
        for day, (value, variance, measurement_count) in reference_dense_solve(
            rows
        ).items()
    )
    actual = collect_tuples(daily_sales_estimates(spark, data_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], rtol=1e-6, atol=1e-6
    )


def make_reading(prd_id, day, recent, cumulative):
    values = (
        prd_id,
        date(2020, 1, 1) + timedelta(days=day),
        "store",
        "",
        recent,
        cumulative,
    )
    return dict(
        zip(["prd_id", "crawling_date", "url", "option_name", *COUNTER_COLUMNS], values)
    )


def test_daily_sales_match_dense_solve(spark, data_dir, tables):
    assert_matches_dense_solve(spark, data_dir, tables["sales_counters"])


def test_handles_long_gaps_daily_readings_single_readings_and_counter_resets(
    spark, tmp_path
):
    readings = [
        make_reading(1, 0, 3, 0),
        make_reading(1, 1200, None, 10**9),
        make_reading(1, 1201, 0, None),
    ]
    readings += [make_reading(2, day, day % 5, day * day) for day in range(9)]
    readings += [
        make_reading(3, 0, 6, None),
        make_reading(4, 0, -1, 5),
        make_reading(5, 0, None, 5),
        make_reading(5, 1, None, 5),
    ]
    readings += [
        make_reading(6, day, None, counter)
        for day, counter in [(0, 900), (7, 907), (14, 3), (21, 10)]
    ]
    data_dir = write_tables(tmp_path, sales_counters=readings)
    assert_matches_dense_solve(spark, data_dir, readings)
    reset_gap_df = daily_sales_estimates(spark, data_dir).filter(
        "prd_id = 6 AND measurements = 0"
    )
    assert collect_tuples(reset_gap_df, "units") == [(pytest.approx(1),)] * 7


def test_held_out_reading_is_imputed_without_leakage():
    counters = [
        (0, 3, 0),
        (7, 9, 14),
        (14, 30, 60),
        (28, 3, 130),
        (35, 6, 5),
        (42, 0, 9),
    ]
    readings = [make_reading(1, *values) for values in counters]
    expected = []
    for held_out_index, linear in [(1, 30), (2, 116 / 3)]:
        estimates = reference_dense_solve(
            [row for index, row in enumerate(readings) if index % 3 != held_out_index]
        )
        previous_date, held_out_date = (
            readings[index]["crawling_date"]
            for index in (held_out_index - 1, held_out_index)
        )
        smoothed = sum(
            value
            for day, (value, *_) in estimates.items()
            if previous_date < day <= held_out_date
        )
        expected.append(
            (
                held_out_date,
                counters[held_out_index][2] - counters[held_out_index - 1][2],
                *map(pytest.approx, (linear, smoothed)),
            )
        )
    result_df = cross_validate_growth(make_df("sales_counters", readings))
    assert (
        collect_tuples(result_df, "crawling_date", "growth", "linear", "smoother")
        == expected
    )


def test_held_out_readings_are_imputed_without_shuffling_daily_rows(
    tmp_path, as_if_large
):
    readings_df = make_df(
        "sales_counters",
        [make_reading(1, day, 6, 2 * day) for day in range(0, 500, 100)],
    )
    result_df = cross_validate_growth(readings_df)
    assert not capture_plan_activity(
        lambda: result_df.write.parquet(f"{tmp_path}/found")
    ).shuffles_of("day", "days", "estimate")
    assert (
        collect_tuples(result_df, "growth", "smoother")
        == [(200, pytest.approx(200))] * 3
    )


def test_smoother_outperforms_linear_interpolation_when_sales_drift(spark, tmp_path):
    daily_units = np.round(30 + 25 * np.sin(np.arange(140) / 12)).astype(int).tolist()
    readings = [
        make_reading(
            1, day, sum(daily_units[day - 2 : day + 1]), sum(daily_units[: day + 1])
        )
        for day in range(2, 140, 7)
    ]
    linear, smoother = collect_tuples(
        counter_fill_accuracy(spark, write_tables(tmp_path, sales_counters=readings))
    )
    assert (linear[:2], smoother[:2]) == (("linear", 18), ("smoother", 18))
    assert smoother[2] < linear[2] / 2 and smoother[2] <= smoother[3]
