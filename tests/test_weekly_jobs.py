"""Tests for the output and rerun behaviour of batch jobs that read the stored tables."""

from datetime import date
from pathlib import Path

import pytest

from shelfspark.analysis.brands import score_brands
from shelfspark.analysis.sales import compute_option_popularity
from shelfspark.analysis.word_network import build_review_edges, build_sentence_edges
from shelfspark.plans.product_merge import (
    merge_duplicate_products,
    merged_ids_table,
    removed_rows_table,
)
from shelfspark.plans.review_upkeep import (
    compact_reviews,
    new_review_analysis,
    review_pseudonym_export,
)
from shelfspark.plans.weekly_analysis import stage_table, weekly_analysis_run
from shelfspark.plans.weekly_facts import fact_rejects_table, weekly_product_facts
from shelfspark.sources.schemas import STORED_TABLES
from shelfspark.sources.warehouse import Warehouse
from tests.support.samples import review
from tests.support.small_shop import SMALL_SHOP
from tests.support.stops import stopping_at
from tests.support.tables import assert_same_rows, make_df, collect_tuples, write_tables


def test_restarted_analysis_runs_only_incomplete_stage(spark, small_shop, tmp_path):
    def get_committed_versions():
        return {
            path.relative_to(tmp_path).parts[:2]
            for path in tmp_path.glob("*/*/_SUCCESS")
        }

    with stopping_at(f"{tmp_path}/new_review_analysis"):
        weekly_analysis_run(spark, small_shop, str(tmp_path))
    versions_before_restart = get_committed_versions()
    report_df = weekly_analysis_run(spark, small_shop, str(tmp_path))
    assert collect_tuples(report_df, "stage_no", "rows_written") == list(
        enumerate([3, 0, 1, 1, 1, 1, 0], start=1)
    )
    assert [
        table for table, _ in get_committed_versions() - versions_before_restart
    ] == ["new_review_analysis"]


def test_analysis_writes_week_partitions_and_rejects_and_retags_on_lexicon_change(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    reviews = [
        review(1, "tasty"),
        review(2, review_date=None, crawling_date=date(2024, 1, 1)),
    ]
    for lexicon, tag in (([], "neutral"), ([("tasty", 1, None)], "positive")):
        data_dir = write_tables(
            tmp_path / "in", **SMALL_SHOP | {"reviews": reviews, "lexicon": lexicon}
        )
        weekly_analysis_run(spark, data_dir, warehouse.root)
        assert collect_tuples(
            stage_table(warehouse, "new_review_analysis").read(), "tag", "reviews"
        ) == [(tag, 1)]
    assert Path(warehouse.root, "weekly_facts/week_start=2024-12-02").is_dir()
    assert collect_tuples(fact_rejects_table(warehouse).read(), "reason") == [
        ("undated",)
    ]


def test_weekly_facts_filter_to_week_range_and_compute_units_from_prior_reading(
    spark, tmp_path
):
    counters = [
        (1, date(2024, 12, day), "store", "", 0, 10 * day) for day in (2, 9, 16)
    ]
    data_dir = write_tables(tmp_path, **SMALL_SHOP | {"sales_counters": counters})
    facts_df = weekly_product_facts(
        spark, data_dir, first_week="2024-12-10", last_week="2024-12-11"
    )
    assert collect_tuples(facts_df, "week_start", "units") == [(date(2024, 12, 9), 70)]


def test_option_without_counter_has_null_units_instead_of_zero():
    counters_df = make_df(
        "sales_counters",
        [(1, date(2024, 12, day), "store", "red", 0, day) for day in (2, 9)],
    )
    options_df = compute_option_popularity(
        counters_df, make_df("reviews", [review(1, review_option="blue")])
    )
    assert collect_tuples(options_df, "option_name", "units", "unit_share") == [
        ("blue", None, None),
        ("red", 7, 1.0),
    ]


def test_product_merge_resumes_after_failure_and_is_idempotent(spark, tmp_path):
    options = [
        (1, "red", 1),
        (1, "red", 1),
        (3, "red", 2),
        (3, "blue", 3),
        (99, "orphan", 4),
    ]
    data_dir = write_tables(tmp_path, **SMALL_SHOP | {"product_options": options})
    warehouse = Warehouse.imported(spark, data_dir, *STORED_TABLES)
    with stopping_at(warehouse.table("products").path):
        merge_duplicate_products(warehouse, "first")
    assert warehouse.table("products").read().count() == 3
    for run_id in ("first", "second"):
        merge_duplicate_products(warehouse, run_id)
        assert collect_tuples(warehouse.table("products").read(), "prd_id", "name") == [
            (1, "cup"),
            (2, "tea"),
        ]
        assert collect_tuples(warehouse.table("product_options").read()) == [
            (1, "blue", 3),
            *options[:2],
            options[4],
        ]
    assert collect_tuples(merged_ids_table(warehouse).read()) == [
        (1, "tea", 1),
        (3, "cup", 1),
    ]
    removed_row = (
        "product_options",
        1,
        '{"prd_id":3,"option_name":"red","option_price":2}',
    )
    assert collect_tuples(removed_rows_table(warehouse, "product_options").read()) == [
        removed_row
    ]


def test_weekly_facts_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_reviews = [review(1, review_date=date(2024, 11, 25)), review(2)]
    rerun_reviews = [
        review(2),
        review(3),
        review(4, review_date=None),
        review(5, prd_id=404),
    ]
    for run_name, reviews in (("earlier", initial_reviews), ("later", rerun_reviews)):
        data_dir = write_tables(
            tmp_path / run_name, **SMALL_SHOP | {"reviews": reviews}
        )
        facts_df = weekly_product_facts(spark, data_dir, output_dir)
    assert collect_tuples(facts_df, "week_start", "reviews") == [
        (date(2024, 11, 25), 1),
        (date(2024, 12, 2), 2),
    ]
    assert Path(output_dir, "weekly_facts/week_start=2024-12-02").is_dir()
    assert collect_tuples(
        fact_rejects_table(Warehouse(spark, output_dir)).read(), "reason"
    ) == [("undated",), ("unknown_product",)]


def test_each_review_is_analysed_once(spark, tmp_path):
    reviews = [
        review(1, "bad", user_id="a", crawling_date=date(2024, 12, 15)),
        review(2, "bad", user_id="a"),
    ]
    reviews += [
        review(3, "good good", user_id="b"),
        review(4, "good good", user_id="b"),
    ]
    data_dir = write_tables(tmp_path, reviews=reviews, lexicon=SMALL_SHOP["lexicon"])

    def run_analysis(run_id):
        return collect_tuples(
            new_review_analysis(spark, data_dir, f"{tmp_path}/out", run_id)
        )

    assert (
        run_analysis("monday")
        == run_analysis("monday")
        == [(date(2024, 12, 2), "positive", 1, 1, 4.0)]
    )
    assert run_analysis("tuesday") == []


def test_compaction_keeps_earliest_record_intact_and_is_idempotent(spark, tmp_path):
    earliest_review = review(
        2, None, user_id=None, crawling_date=date(2024, 1, 1), review_option="L"
    )
    reviews = [
        review(1, "", user_id="", review_rate=1.0),
        earliest_review,
        review(3, " ", user_id=""),
    ]
    warehouse = Warehouse.imported(
        spark, write_tables(tmp_path, reviews=reviews), "reviews"
    )
    assert collect_tuples(compact_reviews(warehouse), "review_id", "copies") == [
        (2, 2),
        (3, 1),
    ]
    assert collect_tuples(compact_reviews(warehouse), "review_id", "copies") == [
        (2, 1),
        (3, 1),
    ]
    assert_same_rows(warehouse.table("reviews").read(), make_df("reviews", reviews[1:]))


def test_export_excludes_user_ids_and_salt(spark, tmp_path, spark_setting):
    spark_setting("spark.sql.parquet.compression.codec", "none")
    # The user ID and salt are dummy values for this test.
    data_dir = write_tables(tmp_path, reviews=[review(1, user_id="someone****")])
    review_pseudonym_export(spark, data_dir, "not-a-real-salt", f"{tmp_path}/out")
    exported_bytes = b"".join(
        path.read_bytes() for path in (tmp_path / "out").rglob("*") if path.is_file()
    )
    assert b"user_key" in exported_bytes
    assert not any(
        text in exported_bytes for text in (b"user_id", b"someone", b"not-a-real-salt")
    )


def test_brand_scores_apply_weights_and_rank_ties_equally():
    schema = "brand_key string, hearts bigint, avg_rate double, units bigint"
    brands_df = make_df(
        schema, [("a", 5, None, 0), ("b", 5, 0.1 + 0.2 + 4, 0), ("c", 9, 4.3, 0)]
    )
    scores_df = score_brands(brands_df, {"hearts": 0.75, "avg_rate": 0.25})
    assert collect_tuples(scores_df, "brand_key", "score") == [
        ("a", 0),
        ("b", 0.125),
        ("c", 0.875),
    ]
    assert collect_tuples(scores_df, "unit_share") == [(None,)] * 3
    assert collect_tuples(score_brands(brands_df.limit(1), {"hearts": 1}), "score") == [
        (0,)
    ]
    with pytest.raises(ValueError, match="weights"):
        score_brands(brands_df, {"fame": 1})


def test_word_pairs_are_counted_once_per_review_including_duplicate_reviews():
    reviews_df = make_df(
        "reviews",
        [
            review(1, "a b. b a! c"),
            review(2, "a b. b a! c"),
            review(3, "A c"),
            review(4, None),
        ],
    )
    assert collect_tuples(
        build_review_edges(reviews_df, min_count=3),
        "word_a",
        "word_b",
        "together",
        "pmi",
    ) == [("a", "c", 3, 0)]
    assert collect_tuples(build_sentence_edges(reviews_df, min_count=1)) == [
        ("a", "b", 2),
        ("a", "c", 1),
    ]
