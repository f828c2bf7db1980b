"""Test the bucketed tables and indexes used by the daily load."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit
from shelfspark.plans.stored_keys import lookup_product_ids, name_index
from shelfspark.sources import bucketed
from shelfspark.sources.bucketed import BucketedTable
from shelfspark.sources.indexes import KeyIndex
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse
from tests.support.plans import bucket_of, find_shuffled_scans
from tests.support.samples import (
    product,
)
from tests.support.stops import stopping_at
from tests.support.tables import make_df, collect_tuples

KEY_VALUE_SCHEMA = "id bigint, value string"
MINUTES_PER_DAY = 24 * 60


def ids(spark, *range_args, value="old"):
    return spark.range(*range_args).withColumn("value", lit(value))


def get_scanned_indexes(job):
    paths = set()
    original_covering = BucketedTable.covering

    def covering_spy(table, keys_df):
        paths.add(table.path)
        return original_covering(table, keys_df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BucketedTable, "covering", covering_spy)
        job()
    return paths


def test_lookup_prunes_buckets_and_does_not_shuffle_bucketed_table(
    spark, tmp_path, as_if_large
):
    table = BucketedTable(
        spark, f"{tmp_path}/it's here", KEY_VALUE_SCHEMA, ["id"], ["id"]
    )
    table.replace(ids(spark, 1000))
    table.append(ids(spark, 0, 1000, 5, value="new"))
    keys_df = make_df("id int", [(5,), (6,), (6,)])
    matched_df = table.covering(keys_df)
    assert collect_tuples(matched_df) == [(5, "new"), (6, "old")]
    assert len(set(map(bucket_of, matched_df.inputFiles()))) <= 2 < table.buckets()
    assert not find_shuffled_scans(ids(spark, 3).join(matched_df, "id", "left"))
    assert table.covering(keys_df.limit(0)).isEmpty()


def test_compaction_and_interrupted_rebucketing_preserve_latest_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "MERGE_FAN_IN", 2)
    table = BucketedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["id"], ["id"])
    keys_df = ids(spark, 3)
    for start_id in range(3):
        table.append(ids(spark, start_id, 500, value=f"write {start_id}"))
        table.tidy()
    expected = [(i, f"write {i}") for i in range(3)]
    monkeypatch.setattr(bucketed, "BUCKET_BYTES", 1000)
    with stopping_at(table.path):
        table.tidy()
    assert (table.buckets(), collect_tuples(table.covering(keys_df))) == (8, expected)
    table.tidy()
    assert (
        table.buckets() > 16
        and collect_tuples(table.covering(keys_df)) == expected
        and table.read().count() == 500
    )


def test_index_syncs_with_external_writes_and_recovers_from_interruption(
    spark, tmp_path, as_if_large
):
    table = VersionedTable(spark, f"{tmp_path}/pairs", KEY_VALUE_SCHEMA)
    table.replace(ids(spark, 100))
    index = KeyIndex(table, ["id"]).build()
    table.append(ids(spark, 100, 103))
    with stopping_at(index.entries.path):
        index.insert_ignore(ids(spark, 99, 105, value="new"), "load")
    for _ in range(2):
        index.insert_ignore(ids(spark, 99, 105, value="new"), "load")
    assert collect_tuples(table.read().filter("value = 'new'"), "id") == [
        (103,),
        (104,),
    ]

    table.replace(ids(spark, 1))
    unmatched_df = index.absent(ids(spark, 3))
    assert collect_tuples(unmatched_df, "id") == [
        (1,),
        (2,),
    ] and not find_shuffled_scans(unmatched_df)


def test_anti_join_does_not_broadcast_small_index(spark, tmp_path, capsys):
    table = VersionedTable(spark, f"{tmp_path}/pairs", KEY_VALUE_SCHEMA)
    table.replace(ids(spark, 100))
    unmatched_df = KeyIndex(table, ["id"]).build().absent(ids(spark, 50, 101))
    assert unmatched_df.collect() == [(100, "old")]
    unmatched_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_lookup_product_ids_returns_only_names_in_batch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("products").replace(
        make_df("products", [product(prd_id) for prd_id in range(100)])
    )
    name_index(warehouse).build()
    names_df = make_df(
        "name string", [("product 7",), ("product 7",), ("unknown",), (None,)]
    )
    assert collect_tuples(lookup_product_ids(warehouse, names_df)) == [("product 7", 7)]
