"""Test error bounds of approximate results and invariants of results that have no unique answer."""

import math

import pytest

from shelfspark.analysis.brands import (
    approx_brand_reviewers,
    estimate_distinct_users,
    build_monthly_user_sketches,
)
from shelfspark.analysis.prices import approx_price_quantiles
from shelfspark.analysis.word_graph import (
    word_betweenness,
    word_communities,
    word_core_numbers,
)
from shelfspark.crawl.fetch_health import approx_fetch_percentiles
from shelfspark.queries import load_sql
from tests.support import graphs
from tests.support.by_hand import group_rows, omit
from tests.support.samples import product
from tests.support.tables import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def links(sql):
    edges = sql(load_sql("sentence_word_edges"))
    return graphs.build_adjacency(
        (edge["word_a"], edge["word_b"], edge["together"]) for edge in edges
    )


def assert_quantiles(row, quantiles, sorted_values, rank_error):
    size = len(sorted_values)
    for column, q in quantiles.items():
        tolerance = rank_error * size + 1
        assert (
            row[column]
            in sorted_values[
                max(math.ceil(q * size - tolerance), 1)
                - 1 : math.floor(q * size + tolerance)
            ]
        )


def test_price_quantiles_are_within_rank_error(spark, data_dir, sql):
    exact = sql(
        f"""SELECT ctg_1, week_start, list_sort(list(d.price)) AS prices
            FROM ({load_sql("day_prices")}) d JOIN ({load_sql("categorised_products")}) USING (prd_id) GROUP BY ALL"""
    )
    rows = group_rows(
        collect_dicts(approx_price_quantiles(spark, data_dir)), "ctg_1", "week_start"
    )
    assert len(rows) == len(exact)
    for group in exact:
        (row,) = rows[group["ctg_1"], group["week_start"]]
        assert row["points"] == len(group["prices"])
        assert_quantiles(
            row, {"p10": 0.1, "p50": 0.5, "p90": 0.9}, group["prices"], 0.001
        )


def test_fetch_percentiles_are_within_rank_error(spark, data_dir, sql):
    exact = sql(
        """SELECT crawl_date, product_set, list_sort(list((epoch_us(finished_at) - epoch_us(started_at)) // 1000)) AS ms
           FROM (SELECT DISTINCT * FROM listing_responses) WHERE finished_at >= started_at GROUP BY ALL"""
    )
    rows = group_rows(
        collect_dicts(approx_fetch_percentiles(spark, data_dir)),
        "crawl_date",
        "product_set",
    )
    assert len(rows) == len(exact)
    for group in exact:
        (row,) = rows[group["crawl_date"], group["product_set"]]
        assert (row["responses"], row["max_ms"]) == (len(group["ms"]), group["ms"][-1])
        assert_quantiles(
            row, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, group["ms"], 0.0005
        )


def test_user_estimates_are_close_to_exact_distinct_counts(spark, data_dir, sql):
    exact = sql(
        rf"""SELECT brand_key, period, count(*) AS reviews, count(DISTINCT user_id) AS users
             FROM (SELECT *, unnest(['all', strftime(review_date, '%Y-%m')]) AS period
                   FROM ({load_sql("dated_reviews")}) JOIN ({load_sql("branded_products")}) USING (prd_id))
             WHERE trim(user_id, E' \t\r\n') <> '' GROUP BY ALL ORDER BY ALL"""
    )
    rows = collect_tuples(approx_brand_reviewers(spark, data_dir))
    assert [row[:3] for row in rows] == [
        tuple(omit(group, "users").values()) for group in exact
    ]
    assert [row[3] for row in rows] == pytest.approx(
        [group["users"] for group in exact], rel=0.05
    )


def test_large_brand_user_estimates_ignore_duplicates_and_partitioning(spark):
    reviews_df = spark.range(60_000).selectExpr(
        "1L AS prd_id",
        "concat('user', id % 50000) AS user_id",
        "make_date(2024, 1 + int(id % 3), 1) AS review_date",
    )
    products_df = make_df("products", [product(1, brand="Acme")])
    baseline, with_duplicates = (
        collect_tuples(
            estimate_distinct_users(build_monthly_user_sketches(df, products_df)).drop(
                "reviews"
            )
        )
        for df in (reviews_df, reviews_df.union(reviews_df).repartition(7))
    )
    assert baseline == with_duplicates
    assert [users for *_, users in baseline] == pytest.approx(
        [20_000, 20_000, 20_000, 50_000], rel=0.05
    )


def test_core_numbers_match_reference(spark, data_dir, links):
    cores = graphs.core_numbers(links)
    expected = [
        {"word": word, "degree": len(links[word]), "core": core}
        for word, core in cores.items()
    ]
    assert_same_rows(word_core_numbers(spark, data_dir), expected)


def test_betweenness_is_within_error_bounds(spark, data_dir, links):
    exact = graphs.betweenness(links)
    rows = collect_tuples(word_betweenness(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (word, len(links[word])) for word in sorted(links)
    ]
    for word, degree, value in rows:
        assert abs(value - exact[word]) <= 0.002 + exact[word] / 20
        assert value >= 0 if degree > 1 else value == 0


def test_communities_are_connected_labelled_by_min_word_and_meet_modularity_threshold(
    spark, data_dir, links
):
    rows = collect_dicts(word_communities(spark, data_dir))
    assert sorted(row["word"] for row in rows) == sorted(links)
    for (label,), members in group_rows(rows, "community").items():
        words = {row["word"] for row in members}
        assert label == min(words)
        assert graphs.find_reachable(links, label, words) == words
        for row in members:
            assert (row["strength"], row["community_size"]) == (
                sum(links[row["word"]].values()),
                len(words),
            )
    assert (
        not links
        or graphs.modularity(links, {row["word"]: row["community"] for row in rows})
        >= 0.15
    )
