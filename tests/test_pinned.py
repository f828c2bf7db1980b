import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from shelfspark.operators.joins import (
    BloomFilter,
    sparse_join,
    join_in_place,
    deduplicate_by_key,
)
from shelfspark.operators.pinned import CheckpointedRows
from shelfspark.scratch import checkpoint, temporary_checkpoints
from tests.support.plans import capture_plan_activity
from tests.support.tables import assert_same_rows, make_df, collect_tuples


@pytest.mark.parametrize(("count", "part_bits"), [(100, 3), (150_000, 16)])
def test_sparse_results_align_with_rows_across_parts(spark, count, part_bits):
    checkpointed = CheckpointedRows(spark.range(count, numPartitions=2), part_bits)
    has_result = expr("id % 7 IN (0, 1, 4) AND id NOT BETWEEN 16 AND 40")
    joined_df = checkpointed.with_results(
        checkpointed.select("id")
        .filter(has_result)
        .select("address", (-col("id")).alias("value"))
    )
    is_correct = col("value").eqNullSafe(when(has_result, -col("id")))
    assert joined_df.agg(F.count("*"), count_if(is_correct), F.sum("id")).first() == (
        count,
        count,
        sum(range(count)),
    )


def test_preserves_duplicate_rows_nulls_and_conflicting_column_names():
    rows = [(None, None, None, None), ("a", 1, 2, 3), ("a", 1, 2, 3)]
    checkpointed = CheckpointedRows(
        make_df("row string, address int, part int, own int", rows)
    )
    actual = collect_tuples(
        checkpointed.with_results(
            checkpointed.select("row").select("address", col("address").alias("number"))
        )
    )
    assert [row[:-1] for row in actual] == rows and len(
        {row[-1] for row in actual}
    ) == 3


def test_empty_input_returns_no_rows():
    checkpointed = CheckpointedRows(make_df("text string", []))
    assert (
        collect_tuples(
            checkpointed.with_results(checkpointed.select().withColumn("value", lit(1)))
        )
        == []
    )


def test_payload_is_not_shuffled_and_temporary_state_is_cleaned_up(
    spark, as_if_large, checkpoint_dir
):
    def add_counts():
        checkpointed = CheckpointedRows(
            spark.range(50).selectExpr("id % 5 AS key", "repeat('wide', id) AS text")
        )
        keys_df = checkpointed.select("key")
        checkpoint(
            checkpointed.with_results(
                keys_df.join(keys_df.groupBy("key").count(), "key").drop("key")
            )
        )

    tables_before = spark.catalog.listTables()
    with temporary_checkpoints(spark):
        activity = capture_plan_activity(add_counts)
    assert activity.shuffles_any("bigint") and not activity.shuffles_any("string")
    assert (
        not list(checkpoint_dir.iterdir())
        and spark.catalog.listTables() == tables_before
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_in_place_matches_plain_join(how):
    left_df = make_df(
        "row string, address int",
        [("a", 1), ("a", 1), ("b", 1), ("c", 2), ("d", None), ("e", 3)],
    )
    right_df = make_df(
        "address int, match string",
        [(1, "one"), (3, None), (None, "none"), (9, "nine")],
    )
    right_df = right_df if how in ("inner", "left") else right_df.union(right_df)
    assert_same_rows(
        join_in_place(left_df, right_df, ["address"], how),
        left_df.join(right_df, "address", how),
    )


def test_bloom_filter_is_saturated_when_false_positive_rate_exceeds_half(
    spark, tiny_filters
):
    for count in (0, 10, 200):
        bloom_filter = BloomFilter(spark.range(count), ["id"])
        assert (
            bloom_filter.is_full()
            == (bloom_filter.passing(spark.range(-1000, 0)).count() > 500)
            == (count == 200)
        )


def test_hot_key_payload_is_not_shuffled_when_bloom_filter_is_saturated(
    spark, as_if_large, tiny_filters
):
    keys = [*range(600), *range(300), *[7] * 450, None, None]
    df = make_df("key int, wide string", [(key, f"w{key}") for key in keys])
    even_keys_df = spark.range(0, 600, 2)
    actual = []
    jobs = [
        lambda: sparse_join(df, even_keys_df.toDF("key"), ["key"], "left_anti"),
        lambda: deduplicate_by_key(df, ["key"]),
    ]
    activity = capture_plan_activity(
        lambda: actual.extend(collect_tuples(checkpoint(job())) for job in jobs)
    )
    assert activity.shuffles_any("bigint") and not activity.shuffles_any("string")
    assert actual == [
        collect_tuples(df.filter("key IS NULL OR key % 2 = 1")),
        collect_tuples(df.distinct()),
    ]
