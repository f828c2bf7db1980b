import random
import zlib
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Row

from shelfspark.llm.sharding import (
    ShardLimits,
    assign_shards,
    document_shards,
    approve_moves,
    assign_whole_buckets,
)
from tests.llm.support import CLASHING_COLUMNS, with_clashing_columns
from tests.support.tables import make_df, collect_dicts, collect_tuples

SIZED = "doc_id bigint, size bigint"
LINK = "a bigint, b bigint"


def get_shard_sizes(rows: list[dict]) -> Counter:
    """Return each shard's size in bytes, after asserting that its slots are contiguous."""
    counts = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (s, slot) for s in counts for slot in range(counts[s])
    }
    return sum((Counter({row["shard"]: row["size"] or 0}) for row in rows), Counter())


def test_balances_shards_and_colocates_duplicate_texts(spark, corpus_dir, texts):
    rows = collect_dicts(document_shards(spark, corpus_dir, shards=4))
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = sorted(
        (doc_id, len(content) + 1, zlib.crc32(content))
        for doc_id, content in encoded_texts.items()
    )
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    assert max(get_shard_sizes(rows).values()) <= 1.01 * min(
        get_shard_sizes(rows)[shard] for shard in range(4)
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_oversized_group_to_respect_shard_capacity(no_broadcast):
    doc_sizes = [(i, 10) for i in range(2400)]
    edges = [(0, i) for i in range(800)] + [(1000, 1001), (1001, 1002)]
    rows = collect_dicts(
        assign_shards(make_df(SIZED, doc_sizes), make_df(LINK, edges), shards=8)
    )
    assert max(get_shard_sizes(rows).values()) <= 3030
    assert (
        Counter(row["shard"] for row in rows if row["doc_id"] < 800).most_common(1)[0][
            1
        ]
        >= 295
    )
    assert len({row["shard"] for row in rows if 1000 <= row["doc_id"] <= 1002}) == 1


def test_label_propagation_leaves_few_cut_edges_when_all_documents_are_linked():
    rng = random.Random(1)
    edges = [(i, i // 8 * 8 + rng.randrange(8)) for i in range(320) for _ in range(4)]
    sizes_df = make_df(SIZED, [(i, rng.randint(50, 150)) for i in range(320)])
    rows = collect_dicts(
        assign_shards(
            sizes_df, make_df(LINK, edges), shards=4, slack=0.05, tolerance=0.03
        )
    )
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.15 * len(edges)
    assert (
        max(get_shard_sizes(rows).values()) <= 1.05 * get_shard_sizes(rows).total() / 4
    )


@pytest.mark.parametrize(
    ("back", "granted", "after"),
    [(40, 2, [100, 100]), (25, 0, [100, 100]), (36, 2, [96, 104])],
)
def test_full_shards_swap_documents_only_within_capacity(back, granted, after):
    requests = [
        Row(shard=0, wanted=1, size=40, gain=9),
        Row(shard=1, wanted=0, size=back, gain=1),
    ]
    moves, final_loads = approve_moves(requests, [100, 100], ShardLimits(capacity=105))
    assert (len(moves), final_loads) == (granted, after)


def test_shard_drops_below_minimum_only_if_unlinked_documents_can_refill_it():
    requests = [
        Row(shard=0, wanted=target_shard, size=4, gain=target_shard)
        for target_shard in (1, 2, 3)
    ]
    assert min(approve_moves(requests, [100] * 4, ShardLimits(105, 95))[1]) == 96
    assert (
        min(approve_moves(requests, [100] * 4, ShardLimits(105, 95, filler=7))[1]) == 88
    )


def test_assigns_whole_buckets_only_while_all_shards_can_reach_minimum_size():
    assignments, shard_loads = assign_whole_buckets(
        [(0, 104), (1, 104), (2, 104), (3, 88)], 4, ShardLimits(105, 95)
    )
    assert ([bucket for bucket, _ in assignments], shard_loads) == (
        [0, 1, 3],
        [104, 104, 88, 0],
    )


def test_balances_sixteen_shards_without_splitting_groups_when_all_documents_have_duplicates(
    spark, tmp_path
):
    texts = [f"text {i % 32:02d}" for i in range(3200)]
    make_df("doc_id bigint, text string", list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_dicts(document_shards(spark, str(tmp_path)))
    assert get_shard_sizes(rows) == dict.fromkeys(range(16), 1600)
    assert len({(row["text_crc32"], row["shard"]) for row in rows}) == 32


def test_finds_minimum_balanced_cut_of_two_connected_cliques():
    edges = [*combinations(range(6), 2), *combinations(range(6, 12), 2), (5, 6)]
    subsets = [subset for size in (5, 6) for subset in combinations(range(12), size)]
    min_cut = min(
        sum((a in subset) != (b in subset) for a, b in edges) for subset in subsets
    )
    assigned_df = assign_shards(
        make_df(SIZED, [(i, 1) for i in range(12)]),
        make_df(LINK, edges),
        shards=2,
        slack=0.17,
    )
    shard_by_doc = dict(collect_tuples(assigned_df, "doc_id", "shard"))
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) == min_cut


def test_handles_nulls_duplicates_and_dangling_edges():
    doc_sizes = [
        (1, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (None, 1),
        *[(i, 1) for i in range(10, 30)],
    ]
    edges_df = make_df(LINK, [(1, 2), (2, 1), (1, 1), (None, 2), (10, 404)])
    assigned_df = assign_shards(
        with_clashing_columns(
            make_df(SIZED, doc_sizes).selectExpr("*", "'old' AS shard")
        ),
        edges_df,
        2,
    )
    assert assigned_df.columns == ["doc_id", "size", *CLASHING_COLUMNS, "shard", "slot"]
    assert Counter(collect_tuples(assigned_df, "doc_id", "size")) == Counter(doc_sizes)
    assert get_shard_sizes(collect_dicts(assigned_df)) == {0: 12, 1: 12}
    assert len(set(collect_tuples(assigned_df.filter("doc_id < 10"), "shard"))) == 1


def test_empty_input_returns_no_rows():
    assert assign_shards(make_df(SIZED, []), make_df(LINK, [])).isEmpty()
