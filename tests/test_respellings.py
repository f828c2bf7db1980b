"""Test name alias classification against a brute-force reference, and the loads that apply its verdicts."""

import re

import pytest
from shelfspark.plans.product_merge import merge_duplicate_products
from shelfspark.plans.respelled_load import classify_name_matches, respelled_name_load
from shelfspark.plans.stored_keys import respellings, resolve_name_aliases
from shelfspark.sources.schemas import STORED_TABLES
from shelfspark.sources.warehouse import Warehouse
from tests.support import by_hand
from tests.support.plans import capture_plan_activity
from tests.support.samples import (
    options_html,
    page,
    product,
    product_html,
    review_item,
    reviews_html,
)
from tests.support.stops import stopping_at
from tests.support.tables import make_df, collect_tuples, write_tables
from tests.test_name_matching import brute_force_similar_pairs, char_trigrams

KETTLE = "Steel kettle 2L"
RENEWED = "Steel kettle 2L new"


def reference_verdicts(observations, products):
    products_by_name = by_hand.group_rows(products, "name")
    stored_trigrams = [(name, char_trigrams(name)) for (name,) in products_by_name]
    for (name,), name_observations in sorted(
        by_hand.group_rows(observations, "name").items()
    ):
        urls, candidates = {row["url"] for row in name_observations}, []
        for _, stored_name, similarity in brute_force_similar_pairs(
            [(name, char_trigrams(name))], stored_trigrams, 0.5
        ):
            has_same_url = any(
                row["url"] in urls for row in products_by_name[stored_name,]
            )
            is_close = similarity >= 0.9 and re.findall("[0-9]+", name) == re.findall(
                "[0-9]+", stored_name
            )
            candidates.append(
                (
                    has_same_url,
                    is_close,
                    similarity,
                    -min(row["prd_id"] for row in products_by_name[stored_name,]),
                    stored_name,
                )
            )
        if not candidates:
            yield name, len(name_observations), "new", None, None, None
            continue
        has_same_url, _, similarity, negated_id, stored_name = max(candidates)
        verdict = (
            "same_address"
            if has_same_url
            else ["new", "close", "ambiguous"][
                min(sum(row[1] for row in candidates), 2)
            ]
        )
        yield name, len(
            name_observations
        ), verdict, -negated_id, stored_name, similarity


@pytest.fixture
def shop(tmp_path):
    """Write a dataset with one stored product, crawled under its name and later an alias, and one new product."""
    pages = [
        page(1, "product", product_html(KETTLE, "100", options_html(("red", "100원")))),
        page(
            2,
            "product",
            product_html(
                RENEWED, "200", options_html(("red", "200원"), ("blue", "300원"))
            ),
            5,
        ),
        page(3, "product", product_html("Steel kettle 3L", "900"), url="shop/large"),
        page(4, "review", reviews_html(KETTLE, review_item("twice"))),
        page(
            5,
            "review",
            reviews_html(RENEWED, review_item("twice"), review_item("once")),
            5,
        ),
    ]
    stored_tables = dict.fromkeys(STORED_TABLES, []) | {
        "products": [product(1, KETTLE)]
    }
    return write_tables(tmp_path / "shop", shop_pages=pages, **stored_tables)


def test_verdicts_match_brute_force_and_only_unmatched_names_become_products(
    spark, data_dir, tables, tmp_path
):
    urls = {row["page_id"]: row["url"] for row in tables["shop_pages"]}
    product_records = list(by_hand.product_page_records(tables))
    stored_names = {row["name"] for row in tables["products"]}
    review_records = [
        {"name": root.text_of("div.product-bar strong"), "url": urls[row["page_id"]]}
        for row, root in by_hand.pages(tables, "review")
    ]
    unmatched_records = [
        row
        for row in product_records + review_records
        if row["name"] and row["name"] not in stored_names
    ]
    expected = list(reference_verdicts(unmatched_records, tables["products"]))
    assert (
        collect_tuples(respelled_name_load(spark, data_dir, output_dir=str(tmp_path)))
        == expected
    )

    aliases = {
        name
        for name, _, verdict, *_ in expected
        if verdict in ("same_address", "close")
    }
    expected_names = [row["name"] for row in tables["products"]] + list(
        {row["name"] for row in product_records} - stored_names - aliases
    )
    assert collect_tuples(
        Warehouse(spark, str(tmp_path)).table("products").read(), "name"
    ) == sorted(zip(expected_names))


def test_classification_handles_numbers_ambiguous_matches_duplicate_names_and_urls(
    no_broadcast,
):
    long_prefix = "Stainless travel mug with a folding handle, bamboo lid and quilted wool jacket, size "
    stored_names = [
        long_prefix + "1",
        "green tea",
        "Green Tea",
        "oolong",
        "oolong",
        "black tea set",
        "black tea sets x",
    ]
    products = [product(prd_id, name) for prd_id, name in enumerate(stored_names)]
    urls = dict.fromkeys(
        [long_prefix + "2", long_prefix + "1!", "GREEN TEA", "Oo long"], "shop/unknown"
    )
    urls |= {"black tea sets": "shop/6", "?": "shop/1"}
    observations = [
        {"name": name, "url": url, "pages": 1} for name, url in urls.items()
    ]
    actual = collect_tuples(
        classify_name_matches(
            make_df("name string, url string, pages bigint", observations),
            make_df("products", products),
        )
    )
    assert actual == list(reference_verdicts(observations, products))
    verdicts = {name: (verdict, prd_id) for name, _, verdict, prd_id, *_ in actual}
    expected = [
        ("new", 0),
        ("close", 0),
        ("ambiguous", 1),
        ("close", 3),
        ("same_address", 6),
        ("new", None),
    ]
    assert [verdicts[name] for name in urls] == expected


def test_name_and_alias_load_as_one_product_after_interrupted_run(
    spark, shop, as_if_large
):
    warehouse = Warehouse(spark)
    with stopping_at(respellings(warehouse).path):
        respelled_name_load(spark, shop, output_dir=warehouse.root, run_id="run")
    for _ in range(2):
        verdicts_df = respelled_name_load(
            spark, shop, output_dir=warehouse.root, run_id="run"
        )
        assert collect_tuples(verdicts_df, "name", "verdict") == [
            (RENEWED, "same_address"),
            ("Steel kettle 3L", "new"),
        ]
    assert collect_tuples(warehouse.table("products").read(), "name", "price") == [
        (KETTLE, 200),
        ("Steel kettle 3L", 900),
    ]
    assert collect_tuples(warehouse.table("product_options").read()) == [
        (1, "blue", 300),
        (1, "red", 100),
    ]
    assert collect_tuples(
        warehouse.table("reviews").read(), "prd_id", "review_text"
    ) == [(1, "once"), (1, "twice")]


def test_names_removed_by_merge_resolve_to_surviving_product(spark):
    warehouse = Warehouse(spark)
    duplicates = [
        product(prd_id, name, url="shop/one")
        for prd_id, name in enumerate(["first", "common", "last"])
    ]
    warehouse.table("products").replace(
        make_df("products", [*duplicates, product(9, "common")])
    )
    respellings(warehouse).append(
        make_df(
            respellings(warehouse).schema, [("First", "first"), ("Common", "common")]
        )
    )
    merge_duplicate_products(warehouse, "merge")
    crawled_df = make_df(
        "page_id int, name string",
        list(enumerate(["first", "First", "last", "common", "Common"])),
    )
    assert [
        name for _, name in collect_tuples(resolve_name_aliases(crawled_df, warehouse))
    ] == ["last"] * 3 + ["common"] * 2


def test_alias_lookup_prunes_buckets_and_incorrect_alias_can_be_reverted(
    spark, as_if_large
):
    warehouse = Warehouse(spark)
    alias_table, df = respellings(warehouse), make_df(
        "page_id int, name string", [(1, "Pot 7"), (2, "Pot 7")]
    )
    alias_table.append(
        make_df(
            alias_table.schema,
            [(f"Pot {number}", f"pot {number}") for number in range(100)],
        )
    )
    assert (
        len(
            capture_plan_activity(
                lambda: resolve_name_aliases(df, warehouse)
            ).buckets_of("/respellings/")
        )
        == 1
    )
    df = df.union(make_df("page_id int, name string", [(3, "Pot 8"), (4, None)]))
    alias_table.append(make_df(alias_table.schema, [("Pot 8", "Pot 8")]))
    assert collect_tuples(resolve_name_aliases(df, warehouse)) == [
        (1, "pot 7"),
        (2, "pot 7"),
        (3, "Pot 8"),
        (4, None),
    ]
