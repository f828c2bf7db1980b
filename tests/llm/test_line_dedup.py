import hashlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfspark.llm.documents import read_corpus_table
from shelfspark.llm.line_dedup import (
    build_line_index,
    drop_repeated_lines,
    repeated_line_report,
)
from shelfspark.llm.perfect_hash import PerfectHash
from shelfspark.queries import load_sql
from tests.llm.support import DOCUMENT_SCHEMA, documents, with_clashing_columns
from tests.support.plans import capture_plan_activity
from tests.support.tables import assert_same_rows, make_df, collect_tuples

LINE = "a line of twenty chars"
PARAMETRIZE_LIMITS = pytest.mark.parametrize(
    "limits",
    [
        {},
        {"max_broadcast_bytes": 24},
        {"max_broadcast_bytes": -1, "probes_per_task": 40},
    ],
    ids=["whole index", "sieve", "no broadcast"],
)


@pytest.mark.parametrize("count", [1, 2, 64, 20_000])
def test_perfect_hash_is_minimal_and_compact_when_keys_share_a_64_bit_word(count):
    keys = np.column_stack([np.arange(count) // 2, np.arange(count) % 2]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.bits) <= 3.6 * count + 256


def test_report_matches_python_reference(spark, corpus_dir, texts):
    lines_by_doc = {
        doc_id: text.encode().split(b"\n") for doc_id, text in texts.items()
    }
    doc_ids_by_line, expected = defaultdict(set), []
    for doc_id, lines in lines_by_doc.items():
        for key in {
            line.strip().lower() for line in lines if len(line.strip().decode()) >= 20
        }:
            doc_ids_by_line[key].add(doc_id)
    for doc_id, lines in sorted(lines_by_doc.items()):
        kept_lines = [
            line
            for line in lines
            if len(ids := doc_ids_by_line[line.strip().lower()]) < 3
            or max(ids) == doc_id
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(kept_lines),
                hashlib.sha256(b"\n".join(kept_lines)).hexdigest(),
            )
        )
    assert (
        collect_tuples(
            repeated_line_report(spark, corpus_dir),
            "doc_id",
            "n_lines",
            "n_dropped",
            "kept_sha256",
        )
        == expected
    )


def test_report_matches_sql_reference(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        repeated_line_report(spark, corpus_dir),
        corpus_sql(load_sql("repeated_line_report")),
    )


@PARAMETRIZE_LIMITS
def test_handles_multiple_shards_and_line_shared_by_all_documents(limits):
    def build_shared_lines(doc_id):
        return [
            LINE,
            f"shared by three documents {doc_id // 3}",
            f"shared by two documents {doc_id // 2}",
        ]

    docs_df = documents(
        *[
            "\n".join(
                [*build_shared_lines(doc_id), f"this document's own line {doc_id}"]
            )
            for doc_id in range(90)
        ]
    )
    index = build_line_index(docs_df, lines_per_shard=10)
    assert index.shard_count == 8
    for doc_id, text, n_lines, n_dropped in collect_tuples(
        drop_repeated_lines(docs_df, index, **limits)
    ):
        assert (n_lines, n_dropped) == (4, (doc_id < 89) + (doc_id % 3 < 2))
        assert text.split("\n")[:-1] == build_shared_lines(doc_id)[n_dropped:]


@PARAMETRIZE_LIMITS
def test_handles_key_normalization_duplicate_rows_and_null_ids(limits):
    short_line = "é" * 19
    duplicate_lines = f"{LINE}\n \t{LINE.upper()}\r"
    docs = [
        (None, f"{short_line}\n{duplicate_lines}"),
        (1, f"{LINE}\n{short_line}\n"),
        (1, f"{LINE}\n{short_line}\n"),
        (2, duplicate_lines),
        (3, None),
    ]
    docs = with_clashing_columns(make_df(DOCUMENT_SCHEMA, docs))
    assert collect_tuples(
        drop_repeated_lines(docs, build_line_index(docs), **limits)
    ) == [
        (None, short_line, 3, 2),
        (1, f"{short_line}\n", 3, 1),
        (1, f"{short_line}\n", 3, 1),
        (2, duplicate_lines, 2, 0),
        (3, "", 1, 0),
    ]


@PARAMETRIZE_LIMITS
def test_empty_index_drops_no_lines(limits):
    index = build_line_index(documents())
    assert drop_repeated_lines(documents(), index, **limits).isEmpty()
    assert collect_tuples(drop_repeated_lines(documents(LINE), index, **limits)) == [
        (0, LINE, 1, 0)
    ]


def test_large_index_avoids_text_shuffle_and_limits_probes(
    spark, corpus_dir, as_if_large, checkpoint_dir, tmp_path
):
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    output_path = str(tmp_path / "cleaned")
    index = build_line_index(docs_df, lines_per_shard=100)
    activity = capture_plan_activity(
        lambda: drop_repeated_lines(
            docs_df, index, max_broadcast_bytes=index.size_bytes - 1
        ).write.parquet(output_path)
    )
    assert activity.shuffles_any("bigint") and not activity.shuffles_any("string")
    cleaned_rows = collect_tuples(spark.read.parquet(output_path))
    assert cleaned_rows == collect_tuples(drop_repeated_lines(docs_df, index))

    checkpoint_metadata = map(pq.read_metadata, checkpoint_dir.glob("*/*.parquet"))
    total_probes = sum(
        metadata.num_rows
        for metadata in checkpoint_metadata
        if "line" in metadata.schema.names
    )
    total_dropped = sum(n_dropped for *_, n_dropped in cleaned_rows)
    assert (
        total_dropped
        < total_probes
        < 2 * total_dropped
        < sum(n_lines for *_, n_lines, _ in cleaned_rows)
    )
