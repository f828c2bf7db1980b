"""Test physical plan properties that matter at scale but do not show up in results on small inputs."""

import re

import pytest

from shelfspark.queries import all_queries
from tests.support.plans import capture_plan_activity


@pytest.fixture
def plan(spark, small_shop, no_broadcast, spark_setting, capsys):
    """Return a function that explains a query as if its tables were too large to broadcast or repartition on read."""
    spark_setting("spark.sql.files.openCostInBytes", "1")

    def explain(name: str) -> str:
        all_queries()[name](spark, small_shop).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "kind"),
    [
        ("product_page_records", "product"),
        ("category_page_summary", "category"),
    ],
)
def test_pages_are_filtered_by_kind_and_parsed_once_without_shuffle(plan, name, kind):
    plan_text = plan(name)
    assert f"EqualTo(kind,{kind})" in plan_text
    assert (nodes(plan_text, "ArrowEvalPython"), nodes(plan_text, "Exchange")) == (1, 0)
    assert "charts" not in plan_text


@pytest.mark.parametrize("name", ["first_good_attempts", "listing_catalog_match"])
def test_json_is_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("parseJson") == 1
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    ("name", "unread"),
    [("fetch_duration_stats", "body"), ("brand_rating_trend", "review_text")],
)
def test_unused_large_columns_are_pruned(plan, name, unread):
    assert unread not in plan(name)


@pytest.mark.parametrize(
    "name", ["rising_words", "brand_keywords", "weekly_best_sellers"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_sampling_avoids_global_sort(plan):
    plan_text = plan("sample_products")
    assert (
        nodes(plan_text, "TakeOrderedAndProject"),
        nodes(plan_text, "Exchange"),
    ) == (1, 0)


@pytest.fixture
def activity(spark, small_shop, as_if_large):
    return lambda name: capture_plan_activity(
        lambda: all_queries()[name](spark, small_shop)
    )


@pytest.mark.parametrize(("name", "batches"), [("stream_listing_archive", 3)])
def test_listing_entries_are_shuffled_at_most_twice(activity, name, batches):
    plan_activity = activity(name)
    assert 0 < len(plan_activity.shuffles_of("entries", "entry_json")) <= 2 * batches
    assert not any("body" in partitioning for partitioning, _ in plan_activity.shuffles)


@pytest.mark.parametrize(
    ("name", "payload"),
    [
        ("classify_responses", "body"),
        ("page_rejects", "html"),
        ("review_compaction", "review_text"),
    ],
)
def test_payload_is_shuffled_at_most_once_and_is_not_a_shuffle_key(
    activity, name, payload
):
    plan_activity = activity(name)
    assert len(plan_activity.shuffles_of(payload)) <= 1
    assert not any(
        payload in partitioning for partitioning, _ in plan_activity.shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "impute_product_fields",
        "stored_table_audit",
        "weekly_product_facts",
        "new_review_analysis",
    ],
)
def test_no_input_is_scanned_more_than_three_times(activity, small_shop, name):
    scan_counts = [
        count for path, count in activity(name).scans.items() if small_shop in path
    ]
    assert 0 < max(scan_counts) <= 3
