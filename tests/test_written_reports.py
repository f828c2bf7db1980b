"""Tests for the tables that report jobs write in addition to the DataFrames they return."""

import json

from shelfspark.analysis.audits import stored_table_audit
from shelfspark.analysis.brands import approx_brand_reviewers, estimate_distinct_users
from shelfspark.crawl.captures import page_rejects
from shelfspark.crawl.fetch_health import classify_responses
from shelfspark.crawl.menu import work_list_from_menu
from shelfspark.sources.inputs import read_table
from tests.support.samples import product, review, work_item
from tests.support.tables import assert_same_rows, collect_tuples, write_tables


def test_union_of_accepted_and_quarantined_pages_equals_input(
    spark, small_shop, tmp_path
):
    page_rejects(spark, small_shop, str(tmp_path))
    partition_paths = [
        f"{tmp_path}/judged_pages/outcome={outcome}"
        for outcome in ("accepted", "quarantined")
    ]
    accepted_df, quarantined_df = map(spark.read.parquet, partition_paths)
    unknown_product_rows = [(page_id, "unknown_product") for page_id in (5, 6, 8)]
    assert collect_tuples(quarantined_df, "page_id", "reason") == [
        (3, "blocked"),
        *unknown_product_rows,
    ]
    assert_same_rows(
        accepted_df.union(quarantined_df).drop("reason"),
        read_table(spark, small_shop, "shop_pages"),
    )


def test_union_of_good_and_rejected_responses_equals_input(spark, small_shop, tmp_path):
    classify_responses(spark, small_shop, str(tmp_path))
    partition_paths = [
        f"{tmp_path}/judged_responses/outcome={outcome}"
        for outcome in ("good", "rejected")
    ]
    good_df, rejected_df = map(spark.read.parquet, partition_paths)
    assert collect_tuples(rejected_df, "resp_id", "verdict") == [
        (1, "empty"),
        (7, "failed"),
    ]
    responses_df = read_table(spark, small_shop, "listing_responses")
    assert_same_rows(
        good_df.union(rejected_df).select(*responses_df.columns), responses_df
    )


def test_audit_writes_invalid_rows_with_reasons(spark, small_shop, tmp_path):
    stored_table_audit(spark, small_shop, str(tmp_path))
    violations_df = spark.read.parquet(f"{tmp_path}/offending_rows").filter(
        "table_name LIKE 'product%'"
    )
    violations = collect_tuples(violations_df, "table_name", "reason", "row")
    assert [
        (table, reason, json.loads(row)["prd_id"]) for table, reason, row in violations
    ] == [
        ("product_options", "missing_value", 1),
        ("product_options", "unknown_product", 99),
        ("products", "missing_value", 2),
        ("products", "missing_value", 3),
        ("products", "repeated_key", 1),
        ("products", "repeated_key", 2),
    ]


def test_sketches_from_separate_runs_can_be_merged(spark, tmp_path):
    for run_name, users in (("first", "abc"), ("second", "cd")):
        reviews = [
            review(review_id, user_id=user) for review_id, user in enumerate(users)
        ]
        data_dir = write_tables(
            tmp_path / run_name, reviews=reviews, products=[product(1, brand="Acme")]
        )
        approx_brand_reviewers(spark, data_dir, output_dir=data_dir)
    merged_df = estimate_distinct_users(
        spark.read.parquet(f"{tmp_path}/*/brand_user_sketches")
    )
    assert collect_tuples(merged_df.filter("period = 'all'")) == [("acme", "all", 5, 4)]


def test_work_list_update_keeps_keys_unique_and_is_idempotent(spark, tmp_path):
    menu = [
        (i, None, name, f"/category/1?catId=7{i}", i)
        for i, name in enumerate(["tea", "cup", "pot"], start=1)
    ]
    # Category 2 shares its ID with another URL, so its missing product set cannot reuse that ID.
    items = [
        work_item(1, is_done=True),
        work_item(2),
        work_item(2, product_set="checkout", ctg_param2="other"),
    ]
    data_dir = write_tables(tmp_path, menu_nodes=menu, work_list=items)
    output_dir = f"{tmp_path}/out"

    added_rows = collect_tuples(
        work_list_from_menu(spark, data_dir, output_dir), "ctg_param2", "product_set"
    )
    assert added_rows == [
        ("71", "checkout"),
        ("72", "checkout"),
        ("73", "checkout"),
        ("73", "model"),
    ]
    assert work_list_from_menu(spark, data_dir, output_dir).isEmpty()
    work_list_df = read_table(spark, output_dir, "work_list")
    assert (
        len(set(collect_tuples(work_list_df, "ctg_id", "product_set")))
        == work_list_df.count()
        == 7
    )
    assert collect_tuples(
        work_list_df.filter("ctg_id = 1"), "is_done", "ctg_name_eng"
    ) == [(False, "pets"), (True, "pets")]
