"""Compare each HTML-parsing query with a pure-Python reference implementation that uses a different parser."""

import re

import pytest

from shelfspark.queries import all_queries, load_sql
from tests.support import by_hand
from tests.support.samples import (
    listing,
    log_entry,
    page,
    product_html,
    response,
    store_html,
    store_page,
    work_item,
)
from tests.support.tables import (
    LazyTables,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
    write_tables,
)

QUERIES = all_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if hasattr(by_hand, name)])
def test_query_matches_python_reference(name, spark, data_dir, tables):
    assert_same_rows(
        QUERIES[name](spark, data_dir), list(getattr(by_hand, name)(tables))
    )


@pytest.mark.parametrize(
    ("name", "ignored", "tables_with_ids"),
    [("stream_product_upsert", ["action"], ["products"])],
)
def test_upsert_preserves_existing_ids_and_assigns_unused_ids(
    name, ignored, tables_with_ids, spark, data_dir, tables
):
    rows = collect_dicts(QUERIES[name](spark, data_dir))
    expected = [
        by_hand.omit(row, *ignored) for row in by_hand.upserted_products(tables)
    ]
    assert_same_rows([by_hand.omit(row, "prd_id") for row in rows], expected)

    existing_ids = {row["prd_id"] for table in tables_with_ids for row in tables[table]}
    assert len({row["prd_id"] for row in rows}) == len(rows)
    for row in rows:
        assert (
            row["prd_id"] not in existing_ids
            if row["stored_id"] is None
            else row["prd_id"] == row["stored_id"]
        )


def test_change_history_detects_product_versions_across_partitions(
    spark, tmp_path, spark_setting
):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_setting("spark.sql.shuffle.partitions", "7")
    prices = "1" * 15 + "2121" + "3" * 12 + "1"
    pages = [
        page(i, "product", product_html("tea", price), minute=i // 10)
        for i, price in enumerate(prices)
    ]
    data_dir = write_tables(tmp_path, shop_pages=pages)
    versions_df = QUERIES["product_change_history"](spark, data_dir)
    assert_same_rows(
        versions_df, list(by_hand.product_change_history(LazyTables(data_dir)))
    )


def test_review_stream_inserts_one_complete_source_row_per_new_key(
    spark, data_dir, tables
):
    rows = collect_dicts(QUERIES["stream_review_insert_ignore"](spark, data_dir))
    expected = by_hand.get_new_reviews(tables, tables["products"])
    assert sorted(map(by_hand.identity, rows)) == sorted(
        map(by_hand.identity, expected)
    )

    source_rows = {
        frozenset(row.items())
        for row in by_hand.review_sightings(tables, tables["products"])
    }
    assert all(frozenset(row.items()) in source_rows for row in rows)


def test_category_frontier_matches_menu_and_page_summaries(
    spark, data_dir, tables, sql
):
    captures = {
        leaf["url"]: []
        for leaf in sql(load_sql("category_menu_leaves"))
        if by_hand.trim(leaf["url"] or "")
    }
    base_urls = {
        row["page_id"]: re.sub(r"&page=[0-9]+\Z", "", row["url"])
        for row in tables["shop_pages"]
    }
    for summary in by_hand.category_page_summary(tables):
        captures.setdefault(base_urls[summary["page_id"]], []).append(summary)
    expected = []
    for url, summaries in captures.items():
        last_page = min(
            21,
            max(
                [
                    1,
                    *(
                        row[name] or 1
                        for row in summaries
                        for name in ("current_page", "max_page")
                    ),
                ]
            ),
        )
        missing_pages = set(range(1, last_page + 1)) - {
            row["current_page"] for row in summaries if row["cards"]
        }
        state = {0: "complete", last_page: "not_started"}.get(
            len(missing_pages), "partial"
        )
        next_page = min(missing_pages, default=None)
        expected.append(
            (
                url,
                last_page,
                last_page - len(missing_pages),
                next_page,
                next_page and f"{url}&page={next_page}",
                state,
            )
        )
    assert collect_tuples(
        QUERIES["category_fetch_frontier"](spark, data_dir)
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("name", "column", "value"),
    [
        ("classify_responses", "verdict", "ok"),
        ("stream_fetch_health", "good", 1),
        ("browser_log_events", "level", "INFO"),
    ],
)
def test_accepts_duplicate_json_keys_with_default_config(
    spark, tmp_path, name, column, value
):
    def add_duplicate_key(text, key):
        return text.replace(f'"{key}"', f'"{key}": 0, "{key}"')

    entry = log_entry(1, "dataReceived", 1)
    data_dir = write_tables(
        tmp_path,
        work_list=[work_item(1)],
        listing_responses=[response(1, add_duplicate_key(listing("a"), "id"))],
        store_pages=[
            store_page(
                1, "store", add_duplicate_key(store_html(3, 30), "recentSaleCount")
            )
        ],
        browser_log=[entry | {"entry": add_duplicate_key(entry["entry"], "level")}],
    )
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert collect_tuples(QUERIES[name](spark, data_dir), column) == [(value,)]
