import hashlib
from collections import defaultdict

import pytest

from shelfspark.llm.exact_dedup import (
    drop_exact_copies,
    exact_copies,
    exact_copy_groups,
)
from shelfspark.queries import load_sql
from tests.llm.support import DOCUMENT_SCHEMA, documents, with_clashing_columns
from tests.support.tables import assert_same_rows, make_df, collect_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_groups_match_sql_reference(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        exact_copy_groups(spark, corpus_dir), corpus_sql(load_sql("exact_copy_groups"))
    )


def test_groups_match_python_reference(spark, corpus_dir, texts):
    groups, expected = defaultdict(list), []
    for doc_id, text in texts.items():
        groups[b"".join(text.encode().split())].append(doc_id)
    for content, ids in groups.items():
        keep_id = min(ids, key=lambda doc_id: (-len(texts[doc_id]), doc_id))
        digest = hashlib.sha256(content).hexdigest()
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    assert collect_tuples(
        exact_copy_groups(spark, corpus_dir), *RESULT_COLUMNS, "text_sha256"
    ) == sorted(expected)


def test_resolves_hash_collisions_by_comparing_bytes(no_broadcast):
    groups_df = exact_copies(
        documents(*[f"text {i % 400}" for i in range(600)]), hash_bytes=1
    )
    assert collect_tuples(groups_df, *RESULT_COLUMNS) == [
        (i, i % 400, 2 if i % 400 < 200 else 1, i < 400) for i in range(600)
    ]


def test_handles_ties_duplicate_rows_and_null_ids():
    rows = [
        (5, "a b"),
        (4, "ab "),
        (4, "ab "),
        (1, "ab"),
        (None, "a   b"),
        (None, "alone"),
        (7, None),
        (8, "\n"),
    ]
    assert collect_tuples(
        exact_copies(with_clashing_columns(make_df(DOCUMENT_SCHEMA, rows))),
        *RESULT_COLUMNS,
    ) == [
        (None, None, 1, True),
        (None, 4, 5, False),
        (1, 4, 5, False),
        (4, 4, 5, True),
        (4, 4, 5, True),
        (5, 4, 5, False),
        (7, 8, 2, False),
        (8, 8, 2, True),
    ]
    assert collect_tuples(drop_exact_copies(make_df(DOCUMENT_SCHEMA, rows))) == [
        (None, "a   b"),
        (None, "alone"),
        (8, "\n"),
    ]


def test_keeps_distinct_texts_sharing_an_id(no_broadcast):
    rows = [(i % 3 or None, f"text {i % 50}") for i in range(600)]
    assert collect_tuples(drop_exact_copies(make_df(DOCUMENT_SCHEMA, rows))) == sorted(
        (1, f"text {i}") for i in range(50)
    )


@pytest.mark.parametrize("operator", [exact_copies, drop_exact_copies])
def test_empty_input_returns_no_rows(operator):
    assert operator(documents()).isEmpty()


@pytest.mark.parametrize("hash_bytes", [16, 1])
def test_groups_are_unchanged_when_duplicates_exceed_bloom_filter_capacity(
    tiny_filters, hash_bytes
):
    docs_df = documents(*[f"text {i % 150}" for i in range(250)], None, " ")
    expected = [(i, i % 150, 1 + (i % 150 < 100)) for i in range(250)]
    actual = collect_tuples(
        exact_copies(docs_df, hash_bytes=hash_bytes), "doc_id", "keep_id", "group_size"
    )
    assert actual == [*expected, (250, 251, 2), (251, 251, 2)]
