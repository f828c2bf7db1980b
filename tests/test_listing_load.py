import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfspark.analysis.listings import (
    extract_entry_fields,
    profile_entry_fields,
    flatten_entry_fields,
    listing_field_union,
)
from shelfspark.plans.typed_archive import listing_typed_archive
from shelfspark.sources.inputs import table_path
from shelfspark.sources.warehouse import Warehouse
from tests.support.by_hand import pick
from tests.support.samples import listing, response, work_item
from tests.support.tables import make_df, collect_dicts, collect_tuples, write_tables


@pytest.fixture
def warehouse(spark, small_shop, tmp_path):
    return Warehouse.imported(spark, small_shop, "work_list", root=str(tmp_path))


@pytest.fixture
def responses_path(small_shop):
    return table_path(small_shop, "listing_responses")


def get_pending_work_items(warehouse):
    return collect_tuples(
        warehouse.table("work_list").read().filter("is_done IS NOT TRUE"),
        "ctg_id",
        "product_set",
    )


def test_flatten_entry_fields_preserves_all_values():
    entries = [
        {"id": "1", "price": 12, "score": 4, "big": 2**60, "position": True},
        {
            "ID": "x",
            "price": "12",
            "score": 4.5,
            "big": 0.5,
            "a.b": {"c": [1]},
            "id": None,
        },
    ]
    fields_df = extract_entry_fields(
        make_df("listing_responses", [response(1, listing(*entries))])
    )
    flat_df = flatten_entry_fields(fields_df, profile_entry_fields(fields_df)).orderBy(
        "position"
    )
    columns = {
        field.metadata["field"]: field.name
        for field in flat_df.schema
        if field.metadata.get("field")
    }
    assert {
        field: [row[name] for row in flat_df.collect()]
        for field, name in columns.items()
    } == {
        "id": ["1", None],
        "ID": [None, "x"],
        "price": ["12", '"12"'],
        "score": [4.0, 4.5],
        "big": [str(2**60), "0.5"],
        "position": [True, None],
        "a.b": [None, '{"c":[1]}'],
    }


def test_field_union_writes_column_per_field_for_wide_entries(spark, tmp_path):
    entry = {f"field{i}": i for i in range(1005)}
    listing_field_union(
        spark,
        write_tables(tmp_path, listing_responses=[response(1, listing(entry))]),
        str(tmp_path),
    )
    (output_row,) = pq.read_table(tmp_path / "listing_entries").to_pylist()
    assert output_row.items() >= entry.items()


def test_typed_archive_preserves_nested_and_mismatched_values_across_schema_evolution(
    spark, tmp_path
):
    def archive(site, day, *entries):
        responses = [response(1, listing(*entries), crawl_date=date(2025, 1, day))]
        data_dir = write_tables(
            tmp_path / site, listing_responses=responses, work_list=[work_item(1)]
        )
        return listing_typed_archive(spark, data_dir, site, str(tmp_path))

    valid = {
        "id": "a",
        "sizes": [{"cm": 1}, {"cm": 2.5}],
        "site": True,
        "tags": [],
        "store": {"grade": 3, "x": "y"},
    }
    mismatched = {
        "id": "b",
        "sizes": [],
        "Site": 7,
        "tags": ["t", None],
        "store": {"name": "n", "grade": "3"},
        "empty": {},
    }
    archive("other", 2, "z")
    archive("shop", 2, valid, mismatched, 5)
    for _ in range(2):
        result_df = archive("shop", 3, {"id": "c", "sizes": "large", "fresh": 1})
    assert collect_tuples(
        result_df, "item_id", "store_name", "store_grade", "tags"
    ) == [
        ("a", None, 3, ""),
        ("b", "n", None, None),
        ("c", None, None, None),
    ]
    archive_df = (
        spark.read.option("mergeSchema", "true")
        .parquet(f"{tmp_path}/typed_listings")
        .orderBy("id")
    )
    a, b, c, z = collect_dicts(archive_df)
    assert (a["sizes"], a["store"]["x"], a["misfits"]) == (
        [{"cm": 1.0}, {"cm": 2.5}],
        "y",
        {},
    )
    assert (a["site__"], b["Site_"], z["site"]) == (True, 7, "other")
    assert {name: json.loads(text) for name, text in b["misfits"].items()} == pick(
        mismatched, "tags", "store", "empty"
    )
    assert (c["fresh"], c["sizes"], c["misfits"]) == (1, None, {"sizes": '"large"'})
