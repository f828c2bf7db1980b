"""Test that brand report steps avoid redundant scans and recomputation. All reviews here are synthetic."""

import pytest

from shelfspark.analysis.word_network import build_review_edges
from shelfspark.sources.warehouse import Warehouse
from tests.support.samples import review
from tests.support.tables import make_df, collect_tuples


def options(*prd_ids):
    return make_df("product_options", [(prd_id, "red", None) for prd_id in prd_ids])


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("product_options").replace(options(1, 1, None), "import")
    warehouse.table("product_options").append(options(2, 2, None), "run--1")
    warehouse.table("product_options").append(options(3), "run--2")
    return warehouse


def test_word_pairs_are_scanned_once_when_adding_both_word_counts(as_if_large):
    texts = ["a b c", "a b c", "A c", None, "", "1"]
    edges_df = build_review_edges(
        make_df("reviews", [review(index, text) for index, text in enumerate(texts)]),
        min_count=2,
    )
    plan = edges_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [a#") == 1
    assert collect_tuples(edges_df.drop("pmi")) == [
        ("a", "b", 2, 3, 2),
        ("a", "c", 3, 3, 3),
        ("b", "c", 2, 2, 3),
    ]
