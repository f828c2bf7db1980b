"""Test blocking episodes against a pure-Python reference and crawl budget allocation against a grid search."""

import random
from datetime import timedelta
from itertools import product

import pytest

from shelfspark.crawl.blocking import blocking_episodes
from shelfspark.crawl.recrawl import recrawl_budget_plan, allocate_crawl_budget
from shelfspark.extract.listings import PAGE_KEY
from shelfspark.operators.intervals import overlap_join, sessionize
from tests.support import by_hand
from tests.support.plans import capture_plan_activity
from tests.support.samples import NOON, listing, response
from tests.support.tables import LazyTables, make_df, collect_tuples, write_tables

DEMAND_SCHEMA = "ctg_id int, listed bigint, pages int, change_rate double"


def chains(times, gap):
    sessions = []
    for time in sorted(times):
        if not sessions or time - sessions[-1][1] > gap:
            sessions.append([time, time])
        sessions[-1][1] = time
    return sessions


def reference_episodes(tables):
    verdicts = {
        row["resp_id"]: row["verdict"] for row in by_hand.classify_responses(tables)
    }
    deduped = {
        row["resp_id"]: row | {"verdict": verdicts[row["resp_id"]]}
        for row in tables["listing_responses"]
    }
    for (product_set,), rows in sorted(
        by_hand.group_rows(deduped.values(), "product_set").items()
    ):
        failed_page_times = [
            [row["started_at"] for row in attempts]
            for attempts in by_hand.group_rows(rows, *PAGE_KEY).values()
            if not any(
                row["verdict"] == "ok" and row["attempt"] <= 10 for row in attempts
            )
        ]
        blocked_times = [
            row["started_at"] for row in rows if row["verdict"] == "blocked"
        ]
        for start, end in chains(blocked_times, timedelta(seconds=300)):
            episode_rows = [row for row in rows if start <= row["started_at"] <= end]
            blocked_ctg_ids = [
                row["ctg_id"] for row in episode_rows if row["verdict"] == "blocked"
            ]
            pages_lost = sum(
                min(times) <= end and max(times) >= start for times in failed_page_times
            )
            yield product_set, start, end, len(blocked_ctg_ids), len(
                set(blocked_ctg_ids)
            ), len(episode_rows), pages_lost


def test_blocking_episodes_match_reference(spark, data_dir, tables):
    assert collect_tuples(blocking_episodes(spark, data_dir)) == list(
        reference_episodes(tables)
    )


def test_multi_day_episode_splits_past_max_gap_without_partitioning_by_product_set_alone(
    spark, tmp_path, as_if_large
):
    starts = [NOON + timedelta(seconds=300 * step) for step in range(600)]
    starts.append(starts[-1] + timedelta(seconds=300, microseconds=1))
    rows = [
        response(i, '<div class="halt-note">', ctg_id=i % 7, started_at=time)
        for i, time in enumerate(starts)
    ]
    rows += [
        rows[0],
        response(-1, listing(), ctg_id=0),
        response(-2, listing(), ctg_id=5, attempt=11),
    ]
    data_dir = write_tables(tmp_path, listing_responses=rows)
    activity = capture_plan_activity(
        lambda: blocking_episodes(spark, data_dir).write.parquet(f"{tmp_path}/episodes")
    )
    actual = collect_tuples(spark.read.parquet(f"{tmp_path}/episodes"))
    assert actual == list(reference_episodes(LazyTables(data_dir)))
    assert [row[3:] for row in actual] == [(600, 7, 602, 6), (1,) * 4]
    single_key_shuffles = [
        columns
        for partitioning, columns in activity.shuffles
        if partitioning.count("#") == 1
    ]
    assert not any(
        {"product_set", "first"} <= columns or "time" in columns
        for columns in single_key_shuffles
    )


@pytest.mark.parametrize("gap", [0, 6])
def test_sessionize_and_overlap_join_across_slot_and_block_boundaries(gap):
    rng = random.Random(gap)
    events = [(rng.choice("ab"), rng.randint(-600, 600)) for _ in range(700)]
    sessions_df = sessionize(
        make_df("key string, time bigint", events),
        ["key"],
        "time",
        gap,
        slots_per_block=4,
    )
    expected = [
        (key, *session)
        for key in "ab"
        for session in chains([time for k, time in events if k == key], gap)
    ]
    assert collect_tuples(sessions_df) == expected

    rows = [(key, time, time + rng.choice([0, 0, 3, 90])) for key, time in events[:200]]
    joined_df = overlap_join(
        make_df("key string, first bigint, last bigint", rows),
        sessions_df,
        ["key"],
        slot=10,
    )
    pairs = [
        (*row, *session[1:])
        for row, session in product(rows, expected)
        if row[0] == session[0]
    ]
    assert collect_tuples(joined_df) == sorted(
        pair for pair in pairs if pair[1] <= pair[4] and pair[3] <= pair[2]
    )


@pytest.mark.parametrize("budget", [0, 0.4, 6, 40])
def test_budget_allocation_maximises_freshness(budget):
    demands = [
        (1, 800, 10, 0.05),
        (2, 81, 2, 0.9),
        (3, 3, 1, 0.5),
        (4, 80, 1, 0.3),
        (5, 0, 1, 0.5),
    ]

    def compute_freshness(crawls):
        return sum(
            listed * frequency / (frequency + rate)
            for (_, listed, _, rate), frequency in zip(demands, crawls)
        )

    planned = [
        frequency
        for *_, frequency in collect_tuples(
            allocate_crawl_budget(make_df(DEMAND_SCHEMA, demands), budget)
        )
    ]
    assert min(planned) == planned[-1] == 0
    assert sum(
        row[2] * frequency for row, frequency in zip(demands, planned)
    ) == pytest.approx(budget, abs=1e-12)
    grid = [
        (*parts, 50 - sum(parts))
        for parts in product(range(51), repeat=3)
        if sum(parts) <= 50
    ]
    best = max(
        compute_freshness(
            [budget * part / 50 / row[2] for part, row in zip(parts, demands)]
        )
        for parts in grid
    )
    assert best <= compute_freshness(planned) + 1e-9 <= best * 1.01 + 1e-8


def test_recrawl_plan_is_written_and_matches_budget(spark, small_shop, tmp_path):
    recrawl_budget_plan(spark, small_shop, 7.5, str(tmp_path))
    plan_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/recrawl_plan"), "pages", "crawls_per_week"
    )
    assert len(plan_rows) == 6 and sum(
        pages * frequency for pages, frequency in plan_rows
    ) == pytest.approx(7.5)
