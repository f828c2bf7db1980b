import random
import statistics
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, spark_partition_id, when

from shelfspark.operators import pairs
from shelfspark.operators.joins import (
    BloomFilter,
    sparse_join,
    lookup,
    deduplicate_by_key,
    salted_join,
)
from shelfspark.operators.merge import (
    first_per_key,
    last_per_key,
    filter_new_rows,
    upsert,
    with_surrogate_keys,
)
from shelfspark.operators.ranking import exact_medians, value_ranks, with_lag_and_lead
from shelfspark.operators.trees import resolve_tree
from tests.support.tables import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a sixth are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 500)
    return spark.range(0, 6000, numPartitions=24).select(
        key.alias("key"), (col("id") % 2).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    dimension_df = spark.range(400).selectExpr("id AS key", "-id AS detail")
    assert_same_rows(
        salted_join(skewed, dimension_df, ["key"], how),
        skewed.join(dimension_df, "key", how),
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, no_broadcast, spark_setting
):
    spark_setting("spark.sql.adaptive.enabled", "false")
    spark_setting("spark.sql.shuffle.partitions", "32")
    joined_df = salted_join(skewed, spark.range(500).toDF("key"), ["key"], "left")
    rows_per_task = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(rows_per_task.values()) < 6000 / 10


def test_lookup_broadcasts_only_small_dimensions(spark, skewed, capsys):
    for size, is_salted in ((10, False), (10**9, True)):
        lookup(skewed, spark.range(size).toDF("key"), ["key"]).explain()
        assert ("_salt" in capsys.readouterr().out) == is_salted


def test_first_and_last_per_key_preserve_nulls():
    df = make_df(
        "key string, at int, value string",
        [("a", 1, None), ("a", 2, "x"), ("a", 3, None), (None, 1, "y")],
    )
    assert collect_tuples(first_per_key(df, ["key"], ["at"])) == [
        (None, 1, "y"),
        ("a", 1, None),
    ]
    latest_df = last_per_key(df, ["key"], ["at"], F.count("*").alias("rows"))
    assert collect_tuples(latest_df) == [(None, 1, "y", 1), ("a", 3, None, 3)]


def test_upsert_and_insert_ignore_are_idempotent():
    target_df = make_df(
        "key int, value string", [(1, "old"), (2, "old"), (2, "repeat")]
    )
    updates_df = make_df("key int, value string", [(1, None), (3, "new")])
    merged_df = upsert(target_df, updates_df, ["key"])
    assert (
        collect_tuples(merged_df)
        == collect_tuples(upsert(merged_df, updates_df, ["key"]))
        == [(1, None), (2, "old"), (2, "repeat"), (3, "new")]
    )
    assert collect_tuples(filter_new_rows(updates_df, target_df, ["key"])) == [
        (3, "new")
    ]
    assert collect_tuples(filter_new_rows(updates_df, merged_df, ["key"])) == []


@pytest.mark.parametrize(
    ("used", "floor"), [([], 0), ([(-5,)], 0), ([(7,), (10**12,)], 10**12)]
)
def test_surrogate_keys_are_unused_unique_and_independent_of_partitioning(
    spark, used, floor
):
    names_df = spark.range(10_000).selectExpr("string(id) AS name")
    existing_df = make_df("id bigint", used)
    first, second = (
        collect_tuples(
            with_surrogate_keys(names_df.repartition(n), "id", ["name"], existing_df)
        )
        for n in (1, 5)
    )
    assert first == second
    assert len({key for _, key in first if key > floor}) == 10_000


def test_ranks_and_medians_are_exact():
    rng = random.Random(1)
    groups = {
        "ties": [rng.choice([0, 0, 1, 5]) for _ in range(200)],
        "wide": [rng.randrange(-(10**15), 10**15) for _ in range(301)],
        "dense": [10**9 + rng.randrange(500) for _ in range(300)],
        "pair": [1, 2],
        "single": [-3],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    df = make_df("key string, value bigint", rows)
    assert dict(collect_tuples(exact_medians(df, ["key"], "value"))) == {
        k: statistics.median(v) for k, v in groups.items()
    }
    for key, value, tie_count, lower_count, group_size in collect_tuples(
        value_ranks(df, ["key"], "value")
    ):
        assert (tie_count, lower_count, group_size) == (
            groups[key].count(value),
            sorted(groups[key]).index(value),
            len(groups[key]),
        )


def test_lag_and_lead_across_slices_match_single_window(spark):
    df = spark.range(100).selectExpr(
        "id % 3 = 0 AS key", "id", "nullif(id % 4, 1) AS value", "id div 7 AS slice"
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = {
        "position": row_number().over(window),
        "group_size": F.count("*").over(Window.partitionBy("key")),
        "previous": lag("value").over(window),
        "next": lead("value").over(window),
    }
    assert_same_rows(
        with_lag_and_lead(df, ["key"], ["id"], col("value")), df.withColumns(expected)
    )


def run_count_pairs(groups, min_count, small_set):
    schema = "group_id bigint, copies bigint, sets array<struct<items: array<int>, score: bigint>>"
    df = make_df(schema, [(group_id, *group) for group_id, group in enumerate(groups)])
    return pairs.count_pairs(pairs.prepare_groups(df), min_count, small_set)


@pytest.mark.parametrize(
    ("min_count", "small_set"), [(1, 5), (3, 5), (6, 5), (3, 100), (3, 0)]
)
def test_frequent_pair_counts_are_exact_for_any_set_size(
    min_count, small_set, monkeypatch, spark_setting
):
    monkeypatch.setattr(pairs, "_PAIRS_PER_SORT", 7)
    monkeypatch.setattr(pairs, "_BYTES_PER_PRODUCT", 500)
    spark_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rng = random.Random(min_count)

    def make_random_set():
        return sorted(
            rng.sample(range(24), rng.choice([*range(6)] * 20 + [6, 10, 11, 17]))
        ), rng.randrange(-5, 5)

    groups = [
        (rng.choice([1, 1, 2]), [make_random_set() for _ in range(rng.randrange(5))])
        for _ in range(100)
    ]
    pair_counts, scores = Counter(), defaultdict(list)
    for copies, sets in groups:
        pair_counts.update(
            {pair: copies for items, _ in sets for pair in combinations(items, 2)}
        )
        for items, score in sets:
            for pair in combinations(items, 2):
                scores[pair] += [score] * copies
    expected = [
        {
            "a": a,
            "b": b,
            "together": count,
            "mean_score": statistics.fmean(scores[a, b]),
        }
        for (a, b), count in pair_counts.items()
        if count >= min_count
    ]
    assert_same_rows(run_count_pairs(groups, min_count, small_set), expected)


def test_large_set_counts_toward_candidate_pairs_without_enumerating_all_pairs():
    groups = [(1, [(list(range(100_000)), 10)]), (4, [([5, 99_999], 0)])]
    assert collect_tuples(run_count_pairs(groups, min_count=5, small_set=512)) == [
        (5, 99_999, 5, 2.0)
    ]


def make_single_set_batch(num_groups, set_size):
    items = pa.ListArray.from_arrays(
        np.arange(num_groups + 1) * set_size, np.tile(np.arange(set_size), num_groups)
    )
    sets = pa.StructArray.from_arrays(
        [items, np.zeros(num_groups, np.int64)], ["items", "score"]
    )
    ones = np.ones(num_groups, np.int64)
    grouped_sets = pa.ListArray.from_arrays(np.arange(num_groups + 1), sets)
    return pa.record_batch(
        {"copies": ones, "sets": grouped_sets, "stripe": 0 * ones, "stripes": ones}
    )


def test_pair_aggregation_memory_is_bounded_for_large_batches():
    batch = make_single_set_batch(1_000_000, 4)
    tracemalloc.start()
    try:
        total_count = sum(
            np.sum(pairs._unpack_pair_sums(sums)["together"].to_pylist())
            for sums in pairs._sum_partition_pairs([batch])
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total_count == 6_000_000 and peak_bytes < 64 << 20


def test_pair_aggregation_memory_is_bounded_for_skewed_row_sizes():
    sets_per_group = [990] * 1_000 + [1] * 10_000
    sets = make_single_set_batch(sum(sets_per_group), 4)["sets"].flatten()
    grouped_sets = pa.ListArray.from_arrays(np.cumsum([0, *sets_per_group]), sets)
    batch = make_single_set_batch(len(sets_per_group), 4).set_column(
        1, "sets", grouped_sets
    )
    tracemalloc.start()
    try:
        partial_sums = pa.Table.from_batches(pairs._sum_partition_pairs([batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    batches = partial_sums.sort_by(
        [("a", "ascending"), ("piece", "ascending")]
    ).to_batches()
    merged = pa.Table.from_batches(pairs._merge_partition_sums(batches, min_count=1))
    expected = [(*pair, 11_000, 1_000_000, 0) for pair in combinations(range(4), 2)]
    assert (
        sorted(zip(*merged.to_pydict().values())) == expected and peak_bytes < 64 << 20
    )


def test_pairs_are_packed_into_rows_and_merged_across_batches():
    partial_sums = pa.Table.from_batches(
        pairs._sum_partition_pairs([make_single_set_batch(3, 400)])
    )
    assert len(partial_sums) < 400 * 399 / 2 / 10
    duplicated_sums = pa.concat_tables([partial_sums, partial_sums]).sort_by(
        [("a", "ascending"), ("piece", "ascending")]
    )
    merged = pa.Table.from_batches(
        pairs._merge_partition_sums(duplicated_sums.to_batches(999), min_count=6)
    )
    assert sorted(zip(*merged.to_pydict().values())) == [
        (*pair, 6, 6, 0) for pair in combinations(range(400), 2)
    ]


def test_frequent_item_pairs_are_merged_in_bounded_batches():
    count = 400_000
    flat_items = np.column_stack(
        [np.zeros(count, np.int64), np.arange(1, count + 1)]
    ).ravel()
    items = pa.ListArray.from_arrays(np.arange(count + 1) * 2, flat_items)
    sets = pa.StructArray.from_arrays(
        [items, np.zeros(count, np.int64)], ["items", "score"]
    )
    groups = make_single_set_batch(count, 2).set_column(
        1, "sets", pa.ListArray.from_arrays(np.arange(count + 1), sets)
    )
    partial_sums = pa.Table.from_batches(
        [
            *pairs._sum_partition_pairs([groups]),
            *pairs._sum_partition_pairs([groups[1::2]]),
        ]
    )
    batches = partial_sums.sort_by(
        [("a", "ascending"), ("piece", "ascending")]
    ).to_batches(100)
    merged = list(pairs._merge_partition_sums(batches, min_count=1))
    assert max(map(len, merged)) < 2 * 100 * pairs._PARTNERS_PER_ROW
    pair_counts = pa.Table.from_batches(merged).sort_by("b")
    assert pair_counts["b"].to_pylist() == list(range(1, count + 1))
    assert pair_counts["together"].to_pylist() == [1, 2] * (count // 2)


def test_pair_merge_memory_is_bounded_for_large_batches():
    partial_sums = pa.Table.from_batches(
        pairs._sum_partition_pairs([make_single_set_batch(1, 2_000)])
    )
    batches = (
        partial_sums.sort_by([("a", "ascending"), ("piece", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    tracemalloc.start()
    try:
        num_pairs = sum(map(len, pairs._merge_partition_sums(batches, min_count=1)))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert num_pairs == 2_000 * 1_999 // 2 and peak_bytes < 16 << 20


def test_frequent_word_pair_counts_are_exact_across_many_merges(monkeypatch):
    monkeypatch.setattr(pairs, "_BYTES_PER_PRODUCT", 20_000)
    monkeypatch.setattr(pairs, "_ROWS_PER_MERGE", 3)
    paired_words = random.Random(0).choices(
        [f"말{number}" for number in range(2_000)], k=6_000
    )
    schema = "group_id bigint, copies bigint, sets array<struct<items: array<string>, score: bigint>>"
    df = make_df(
        schema,
        [
            (group_id, 1, [(["가", word], 0)])
            for group_id, word in enumerate(paired_words)
        ],
    )
    expected = [
        ("가", word, count, 0.0)
        for word, count in Counter(paired_words).items()
        if count >= 3
    ]
    assert sorted(
        collect_tuples(pairs.count_pairs(pairs.prepare_groups(df), min_count=3))
    ) == sorted(expected)


def test_resolve_tree_handles_deep_hierarchy_and_cycle():
    chain = [(node, node - 1 or None, "x") for node in range(1, 301)]
    branch_and_cycle = [(400, 150, ""), (500, 501, ""), (501, 500, "")]
    nodes_df = make_df(
        "node_id bigint, parent_id bigint, name string", chain + branch_and_cycle
    )
    resolved = {row[0]: row[1:] for row in collect_tuples(resolve_tree(nodes_df, ">"))}
    for node in range(1, 301):
        assert resolved[node] == (
            True,
            1,
            node,
            ">".join("x" * node),
            2 if node <= 150 else 1,
        )
    assert resolved[400] == (True, 1, 151, "x>" * 150, 1)
    assert resolved[500] == resolved[501] == (False, None, None, None, None)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("nullif(id, 5) AS key")
    bloom_filter = BloomFilter(
        make_df("key int", [(key,) for key in [None, *range(0, 100_000, 100)]]), ["key"]
    )
    matched_keys = {key for (key,) in collect_tuples(bloom_filter.passing(df))}
    assert matched_keys >= {None, *range(0, 100_000, 100)} and len(matched_keys) < 1010
    assert bloom_filter.failing(df).count() == 100_000 - len(matched_keys)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sparse_join_without_broadcast_matches_plain_join(no_broadcast, how):
    left_df = make_df(
        "wide string, key int", [("a", 1), ("b", 1), ("c", 2), ("d", None)]
    )
    right_df = make_df(
        "key int, note string", [(1, "one"), (None, "none"), (9, "nine")]
    )
    assert_same_rows(
        sparse_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_deduplicate_by_key_keeps_one_row_per_key():
    df = make_df(
        "key int, wide string",
        [(1, "a"), (1, "a"), (1, "a"), (2, None), (None, "b"), (None, "b")],
    )
    assert collect_tuples(deduplicate_by_key(df, ["key"])) == [
        (None, "b"),
        (1, "a"),
        (2, None),
    ]
