import random
from collections import Counter
from itertools import combinations, product

import pytest

from shelfspark.llm import decontamination
from shelfspark.llm.decontamination import (
    benchmark_contamination,
    find_benchmark_overlaps,
    drop_contaminated,
    mark_contaminated,
)
from shelfspark.llm.spaced_seeds import SeedScheme
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns
from tests.support.tables import make_df, collect_tuples

BENCHMARK_WORDS = [f"word{i}" for i in range(13)]


def benchmark(*texts):
    return make_df("item_id bigint, text string", list(enumerate(texts)))


def replace_words(words, *positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(words)
    )


def test_marks_exactly_the_documents_containing_a_benchmark_item(
    spark, corpus_dir, corpus, texts
):
    def normalize(text):
        return " ".join(
            "".join(char if char.isalnum() else " " for char in text.casefold()).split()
        )

    items = [normalize(row["text"]) for row in corpus["benchmark"]]
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_tuples(
                benchmark_contamination(spark, corpus_dir), "doc_id", "contaminated"
            )
        )
        == expected
    )


def test_matches_two_substitutions_at_any_position_but_not_three():
    position_sets = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = documents(
        *[
            f"Before it, {replace_words(BENCHMARK_WORDS, *positions).upper()}!"
            for positions in position_sets
        ]
    )
    assert collect_tuples(
        find_benchmark_overlaps(docs_df, benchmark(" ".join(BENCHMARK_WORDS)))
    ) == [(i, 0, 2, 15, 2) for i in range(78)]


def test_overlaps_match_brute_force_window_comparison(no_broadcast):
    rng = random.Random(4)
    item, *texts = (
        [rng.choice("ab") for _ in range(size)]
        for size in [20, *(rng.randint(0, 30) for _ in range(150))]
    )
    expected = []
    for doc_id, words in enumerate(texts):
        windows = [
            (
                start,
                sum(a != b for a, b in zip(words[start : start + 13], item[offset:])),
            )
            for start in range(len(words) - 12)
            for offset in range(len(item) - 12)
        ]
        if matches := [window for window in windows if window[1] <= 2]:
            expected.append(
                (
                    doc_id,
                    0,
                    matches[0][0],
                    matches[-1][0] + 13,
                    min(count for _, count in matches),
                )
            )
    assert 20 < len(expected) < 130
    assert (
        collect_tuples(
            find_benchmark_overlaps(
                documents(*map(" ".join, texts)), benchmark(" ".join(item))
            )
        )
        == expected
    )


@pytest.mark.parametrize("passages_per_seed", [1, 1000])
def test_both_code_paths_match_brute_force_for_all_item_lengths(
    monkeypatch, passages_per_seed
):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_SEED", passages_per_seed)
    rng = random.Random(5)
    items, texts = (
        [rng.choices("ab", k=size) for size in sizes]
        for sizes in ([*range(1, 16), 15], range(30))
    )
    expected = []
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        width = min(len(item), 13)
        windows = [
            (
                start,
                sum(
                    a != b for a, b in zip(words[start : start + width], item[offset:])
                ),
            )
            for start in range(len(words) - width + 1)
            for offset in range(len(item) - width + 1)
        ]
        if matches := [
            window for window in windows if window[1] <= max(min(2, width - 8), 0)
        ]:
            expected.append(
                (
                    doc_id,
                    item_id,
                    matches[0][0],
                    matches[-1][0] + width,
                    min(count for _, count in matches),
                )
            )
    assert any(
        len(items[item_id]) == 12 and n_substitutions == 2
        for _, item_id, *_, n_substitutions in expected
    )
    input_dfs = documents(*map(" ".join, texts)), benchmark(*map(" ".join, items))
    assert collect_tuples(find_benchmark_overlaps(*input_dfs)) == expected
    item_counts = Counter(doc_id for doc_id, *_ in expected)
    assert collect_tuples(mark_contaminated(*input_dfs), "doc_id", "n_items") == [
        (i, item_counts[i]) for i in range(30)
    ]


def test_common_prefix_does_not_cause_all_pairs_comparison(monkeypatch):
    candidate_counts = []
    original_verify = decontamination._verified_windows

    def count_and_verify(hits, plan):
        candidate_counts.append(hits.count())
        return original_verify(hits, plan)

    monkeypatch.setattr(decontamination, "_verified_windows", count_and_verify)
    questions = [
        f"Which of the following is true about {prose(i, 10)}" for i in range(599)
    ]
    marked_df = mark_contaminated(
        documents(*questions[299:]), benchmark(*questions[:300])
    )
    assert collect_tuples(
        marked_df.filter("contaminated"), "doc_id", "n_items", "item_id", "width"
    ) == [(0, 1, 299, 13)]
    assert candidate_counts[0] < 300


def test_ignores_items_shorter_than_min_width():
    docs_df = documents("Yes, it is.", prose(1))
    benchmark_df = benchmark("yes", prose(1, 5))
    assert collect_tuples(
        drop_contaminated(docs_df, benchmark_df, min_width=2), "doc_id"
    ) == [(0,)]


def test_handles_short_items_long_texts_duplicate_rows_and_null_ids():
    short_item = prose(1, 8)
    shorter_item = prose(2, 7)
    benchmark_df = benchmark(None, "", short_item, short_item, shorter_item)
    rows = [
        (None, short_item),
        (1, f"{prose(3, 50_000)} {short_item}"),
        (2, replace_words(short_item.split(), 0)),
        (3, shorter_item),
    ]
    marked_df = mark_contaminated(
        with_clashing_columns(make_df(DOCUMENT_SCHEMA, [*rows, (4, None), (4, None)])),
        benchmark_df,
    )
    assert collect_tuples(
        marked_df, "doc_id", "contaminated", "item_id", "first_word"
    ) == [
        (None, True, 2, 0),
        (1, True, 2, 50_000),
        (2, False, None, None),
        (3, True, 4, 0),
        *[(4, False, None, None)] * 2,
    ]


def test_reports_and_counts_all_items_sharing_a_leaked_passage(no_broadcast):
    shared_passage = prose(1, 60)
    suffix = prose(2, 20)
    items = [
        (None, shared_passage),
        (0, shared_passage),
        (1, shared_passage),
        (2, f"{shared_passage} {suffix}"),
        (3, prose(3)),
    ]
    items = make_df("item_id bigint, text string", [*items, items[1]])
    docs_df = documents(
        " ".join(shared_passage.split()[20:33]), f"{shared_passage} {suffix}", suffix
    )
    assert set(collect_tuples(find_benchmark_overlaps(docs_df, items))) == {
        *[(0, item_id, 0, 13, 0) for item_id in (None, 0, 1, 2)],
        *[(1, item_id, 0, 60, 0) for item_id in (None, 0, 1)],
        (1, 2, 0, 80, 0),
        (2, 2, 0, 20, 0),
    }
    assert collect_tuples(mark_contaminated(docs_df, items), "doc_id", "n_items") == [
        (0, 4),
        (1, 4),
        (2, 1),
    ]


def test_keeps_clean_rows_sharing_an_id_with_contaminated_rows():
    clean_rows = [(None, prose(2)), (1, prose(3)), (1, prose(3))]
    contaminated_rows = [(None, prose(1)), (1, prose(1))]
    assert (
        collect_tuples(
            drop_contaminated(
                make_df(DOCUMENT_SCHEMA, contaminated_rows + clean_rows),
                benchmark(prose(1)),
            )
        )
        == clean_rows
    )


def test_empty_inputs_have_no_overlaps():
    assert collect_tuples(
        mark_contaminated(documents(prose(1)), benchmark()), "contaminated"
    ) == [(False,)]
    assert mark_contaminated(documents(), benchmark(prose(1))).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SeedScheme(masks=("111111",))
