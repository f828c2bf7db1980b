"""Test the skyline (Pareto frontier) operator against a brute-force pairwise comparison."""

import random
from operator import ge

import pytest
from pyspark.sql.functions import col

from shelfspark.operators.skyline import with_skyline
from tests.support.tables import make_df, collect_tuples

ROW_SCHEMA = "market string, name string, x bigint, y bigint, z bigint"


def brute_force_skyline(rows):
    def dominates(candidate, row):
        return (
            candidate[0] == row[0]
            and candidate[2:] != row[2:]
            and all(map(ge, candidate[2:], row[2:]))
        )

    skyline = [
        row for row in rows if not any(dominates(candidate, row) for candidate in rows)
    ]
    return sorted(
        (
            *row,
            min(
                (candidate[1] for candidate in skyline if dominates(candidate, row)),
                default=None,
            ),
        )
        for row in rows
    )


def run_skyline(rows, **options):
    return collect_tuples(
        with_skyline(
            make_df(ROW_SCHEMA, rows),
            ["market"],
            "name",
            list(map(col, "xyz")),
            **options,
        )
    )


def test_handles_ties_trade_offs_and_single_row_groups_across_small_blocks(
    no_broadcast,
):
    rng = random.Random(6)

    def sample_anticorrelated_point():
        x, y = rng.randint(0, 40), rng.randint(0, 40)
        return x, y, rng.randint(0, 3) - x - y

    samplers = {
        "ties": lambda: tuple(rng.choices(range(3), k=3)),
        "independent": lambda: tuple(
            rng.randint(-(2**63), 2**63 - 1) for _ in range(3)
        ),
        "trade-off": sample_anticorrelated_point,
        "equal": lambda: (1, 1, 1),
    }
    rows = [
        (market, f"b{rng.random()}", *sample_point())
        for market, sample_point in samplers.items()
        for _ in range(300)
    ]
    rows.append(("alone", "a", 0, 0, 0))
    assert run_skyline(rows, points_per_block=16) == brute_force_skyline(rows)


@pytest.mark.parametrize(
    "rows", [[], [("", "a", 1, 1, 1), ("", "b", 2, 2, 2), ("", "c", 3, 3, 3)]]
)
def test_dominated_row_is_never_reported_as_dominator(rows):
    assert run_skyline(rows) == brute_force_skyline(rows)
