import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfspark.llm.importance import (
    ResamplingConfig,
    importance_draw,
    rank_by_importance,
    resample,
)
from shelfspark.llm.ngram_hashes import iter_ngram_checksums, split_words
from shelfspark.llm.sample_sort import (
    split_runs,
    select_splitters,
    sort_key,
    build_sorted_runs,
    with_ranks,
)
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns
from tests.support.plans import capture_plan_activity
from tests.support.tables import make_df, collect_tuples

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def checksums(text, ngram_size):
    words = tokenize_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + ngram_size]))
        for start in range(len(words) - ngram_size + 1)
    ]


def reference_sample(rows, target_texts):
    def hash_features(text):
        return [
            checksum % 10_000 for checksum in checksums(text, 1) + checksums(text, 2)
        ]

    features = [hash_features(text) for _, text in rows]
    corpus_counts, target_counts = (
        Counter(b for buckets in docs for b in buckets)
        for docs in (features, map(hash_features, target_texts))
    )
    totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    ratios = [
        (target_counts[bucket] + 1)
        * totals[0]
        / ((corpus_counts[bucket] + 1) * totals[1])
        for bucket in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    scored_rows = []
    for (doc_id, _), buckets in zip(rows, features):
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored_rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible_rows = [
        row
        for row, (_, text) in zip(scored_rows, rows)
        if len(tokenize_words(text)) >= 20
    ]
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(eligible_rows[: len(eligible_rows) // 4], 1):
        row[4] = rank
    return Counter(map(tuple, scored_rows))


def test_importance_sample_matches_python_reference(spark, corpus_dir, corpus, texts):
    expected = reference_sample(
        list(texts.items()), [row["text"] for row in corpus["benchmark"]]
    )
    assert Counter(collect_tuples(importance_draw(spark, corpus_dir))) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.text("aZ09/:@`{ \x00Äé한") | st.text("ab한", min_size=40, max_size=90),
        min_size=1,
    )
)
def test_incremental_checksums_match_checksums_of_joined_words(batch):
    batch = [*batch, " ".join(batch)]
    for ngram_size, (doc_indices, actual) in enumerate(
        iter_ngram_checksums(split_words(pa.array(batch)), 3), 1
    ):
        expected = [
            (i, checksum)
            for i, text in enumerate(batch)
            for checksum in checksums(text, ngram_size)
        ]
        assert list(zip(doc_indices.tolist(), actual.tolist())) == expected


@pytest.mark.parametrize("target_texts", [[prose(1), None, "", prose(1)], []])
def test_handles_nulls_ties_duplicate_rows_and_clashing_columns(
    target_texts, no_broadcast
):
    rows = [
        (None, prose(1)),
        (None, prose(2)),
        (1, None),
        (2, "?"),
        (3, prose(3, 19)),
        *[(4, prose(1))] * 9,
    ]
    rows += [(-doc_id, prose(doc_id, 20)) for doc_id in range(1, 30)]
    corpus_df = with_clashing_columns(make_df(DOCUMENT_SCHEMA, rows)).withColumn(
        "rank", lit("x")
    )
    ranked_df = rank_by_importance(
        corpus_df, with_clashing_columns(documents(*target_texts))
    )
    assert Counter(collect_tuples(ranked_df, *COLUMNS)) == reference_sample(
        rows, target_texts
    )


def test_samples_nothing_from_empty_input_or_only_short_documents():
    assert rank_by_importance(documents(), documents("a")).isEmpty()
    assert collect_tuples(
        rank_by_importance(documents("a b"), documents("a")), "n_features", "rank"
    ) == [(3, None)]


def test_resample_preserves_columns_and_favours_documents_similar_to_target(
    no_broadcast,
):
    corpus_df = with_clashing_columns(
        documents(*[prose(0 if i % 10 == 0 else i, 60) for i in range(400)])
    )
    sampled_df = resample(
        corpus_df, documents(*[prose(0, 60)] * 500), ResamplingConfig(percent=10)
    )
    ids = [doc_id for (doc_id,) in collect_tuples(sampled_df, "doc_id")]
    assert sampled_df.columns == corpus_df.columns and len(ids) == 40
    assert sum(doc_id % 10 == 0 for doc_id in ids) >= 30


def test_resample_does_not_shuffle_text_regardless_of_sample_size(
    spark, tmp_path, as_if_large
):
    rows = list(enumerate(map(prose, range(80))))
    target_texts = [prose(1)]
    make_df(DOCUMENT_SCHEMA, rows).write.parquet(f"{tmp_path}/corpus")
    corpus_df = spark.read.parquet(f"{tmp_path}/corpus")
    activity = capture_plan_activity(
        lambda: resample(corpus_df, corpus_df.filter("doc_id = 1")).write.parquet(
            f"{tmp_path}/drawn"
        )
    )
    expected = sorted(
        rows[doc_id]
        for doc_id, *_, rank in reference_sample(rows, target_texts)
        if rank
    )
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/drawn")) == expected
        and len(expected) == 20
    )
    assert activity.shuffles and not activity.shuffles_any("string")


def test_ranks_match_sort_order_when_samples_need_recursive_sorting():
    rng = random.Random(2)
    values = [
        None,
        -(2**63),
        2**63 - 1,
        -1,
        0,
        256,
        *(rng.randint(-999, 999) for _ in range(3000)),
    ]
    input_df = make_df(
        "value bigint, number int", [(value, i) for i, value in enumerate(values)]
    ).repartition(7)
    ranked_df = with_ranks(
        input_df, sort_key(col("value"), col("number")), rows_per_part=100
    )
    sorted_indices = sorted(
        range(len(values)), key=lambda i: (values[i] is None, values[i] or 0)
    )
    assert collect_tuples(ranked_df, "rank", "number") == list(
        enumerate(sorted_indices, 1)
    )


def test_partitions_stay_below_twice_target_size_with_skewed_keys(spark):
    skewed_key = when(col("id") % 3 == 0, F.hash("id")).otherwise(7)
    runs = build_sorted_runs(spark.range(20_000, numPartitions=5), sort_key(skewed_key))
    segments = split_runs(runs, select_splitters(runs, 10, 2000))
    sizes = [size for _, size in collect_tuples(segments.groupBy("part").sum("size"))]
    assert len(sizes) == 10 and sum(sizes) == 20_000 and max(sizes) < 4000
