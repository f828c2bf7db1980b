"""Tests for the toxicity classifier. The insults in this file are synthetic."""

import zlib
from collections import defaultdict
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from shelfspark.llm import toxicity
from shelfspark.llm.gru import Network
from shelfspark.llm.toxicity import (
    document_toxicity,
    fit_toxicity_model,
    score_texts,
    toxicity_score,
)
from shelfspark.llm.word_inputs import (
    BUCKET_BITS,
    STRIDE,
    WINDOW,
    TokenizedTexts,
    WordFeatures,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support.tables import LazyTables, make_df, collect_dicts, collect_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture
def small_network():
    rng = np.random.default_rng(3)
    network = Network(
        *(rng.normal(0, 0.7, weights.shape) for weights in Network.random(3, 2, rng))
    )
    return network, rng.normal(size=(5, 3, 4)), np.arange(5)[:, None] < [5, 3, 1, 0]


@pytest.fixture(scope="module")
def model():
    toxic_texts = [
        f"{prose(i, 40)} snargle{'abcdefgh'[i % 8]} {prose(-i, 150)}"
        for i in range(1, 41)
    ]
    labels = [(i, int(i < 40)) for i in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (404, 1),
    ]
    documents_df = with_clashing_columns(
        documents(*toxic_texts, *map(prose, range(100, 259)), None)
    )
    return fit_toxicity_model(documents_df, make_df(LABEL_SCHEMA, labels))


def test_gradients_match_finite_differences(small_network):
    network, inputs, mask = small_network
    d_logits = np.array([1.0, -2.0, 0.5, 1.0])
    gradients, d_inputs = network.backward(
        network.forward(inputs, mask, training=True)[1], d_logits
    )
    for values, gradient in zip([*network, inputs], [*gradients, d_inputs]):
        for index in np.ndindex(values.shape):
            baseline = network.forward(inputs, mask)[0] @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                network.forward(inputs, mask)[0] @ d_logits - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_padding_is_ignored_in_both_directions(small_network):
    network, inputs, mask = small_network
    assert network.forward(inputs, mask)[0][1] == pytest.approx(
        network.forward(inputs[:3], mask[:3])[0][1]
    )


@pytest.mark.parametrize("length", [0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 1000])
def test_windows_overlap_and_cover_every_word(length):
    text_ids, windows = TokenizedTexts.of(
        pa.array([" ".join(f"w{i}" for i in range(length)), "next"])
    ).windows()
    text_windows = windows[text_ids == 0]
    assert set(text_windows.ravel()) - {-1} == set(range(length))
    assert len(text_windows) and all(
        curr[0] - prev[0] <= STRIDE
        for prev, curr in zip(text_windows, text_windows[1:])
    )


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, corpus_dir, corpus, monkeypatch
):
    training_ids = []

    def spy_fit(documents_df, labels_df, max_rows):
        training_ids.extend(doc_id for (doc_id,) in collect_tuples(labels_df, "doc_id"))
        return fit_toxicity_model(documents_df, labels_df, max_rows)

    monkeypatch.setattr(toxicity, "fit_toxicity_model", spy_fit)
    scored = {
        row["doc_id"]: row
        for row in collect_dicts(document_toxicity(spark, corpus_dir))
    }
    assert len(scored) == len(corpus["documents"])
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    assert training_ids and not any(
        scored[doc_id]["held_out"] for doc_id in training_ids
    )

    held_out = [
        (row["toxic"], scored[row["doc_id"]])
        for row in corpus["labels"]
        if scored[row["doc_id"]]["held_out"]
    ]
    assert fmean(row["predicted"] for toxic, row in held_out if toxic) >= 0.8
    assert fmean(row["predicted"] for toxic, row in held_out if not toxic) <= 0.03


def test_held_out_recall_reaches_90_percent_with_hundreds_of_toxic_examples(
    spark, test_data
):
    predicted = dict(
        collect_tuples(
            document_toxicity(spark, f"{test_data}/sf0.1").filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    held_out = [
        row
        for row in LazyTables(test_data / "sf0.1")["labels"]
        if row["doc_id"] in predicted
    ]
    non_toxic, toxic = (
        [predicted[row["doc_id"]] for row in held_out if row["toxic"] == label]
        for label in (0, 1)
    )
    assert fmean(toxic) >= 0.9 and fmean(non_toxic) <= 0.01


def test_scores_depend_on_learned_word_and_character_embeddings(model):
    seen, unseen, non_toxic = (
        WordFeatures.of(pa.array(["snarglea", "snarglez", "table"]))
        .embedded(model.embeddings)
        .T
    )
    assert [
        half.any()
        for vector in (seen, unseen, non_toxic)
        for half in np.split(vector, 2)
    ] == [1, 1, 0, 1, 0, 0]
    texts = pa.array([f"{prose(300)} snarglea", f"{prose(300)} table"])
    toxic_score, non_toxic_score = score_texts(
        texts, model._replace(embeddings=np.zeros_like(model.embeddings))
    )
    assert (
        toxic_score == pytest.approx(non_toxic_score)
        and non_toxic_score < 0.3
        and score_texts(texts, model)[0] >= 0.7
    )


def test_embeddings_and_gradients_match_per_feature_loop():
    rng = np.random.default_rng(1)
    word_features = WordFeatures.of(pa.array(["a", "banana", "bananas", "한글"]))
    table = rng.random((2, 1 << BUCKET_BITS))
    vocabulary = rng.random(1 << BUCKET_BITS) < 0.8
    d_embedded = rng.normal(size=(4, 4))
    expected = defaultdict(float)
    word_buckets, ngram_buckets = np.split(word_features.buckets.T, [4])
    for word, word_ngrams in enumerate(
        np.split(ngram_buckets, np.cumsum(word_features.gram_counts)[:-1])
    ):
        for rows, features in [
            (slice(0, 2), [word_buckets[word]]),
            (slice(2, 4), word_ngrams),
        ]:
            max_pooled = np.max(
                [table[:, pair].min(axis=1) for pair in features], axis=0
            )
            assert word_features.embedded(table)[rows, word] == pytest.approx(
                max_pooled
            )
            for bucket in [
                bucket for pair in features if vocabulary[pair].all() for bucket in pair
            ]:
                expected[bucket] = expected[bucket] + d_embedded[rows, word]
    buckets, gradients = word_features.bucket_gradients(d_embedded, vocabulary)
    assert buckets.tolist() == sorted(expected) and np.allclose(
        gradients.T, [expected[bucket] for bucket in buckets]
    )


def test_forward_pass_matches_reference_gru_equations(small_network):
    network, inputs, mask = small_network

    def run_gru(direction, steps):
        state = np.zeros(2)
        for step in steps:
            input_proj = np.split(
                network.input[direction] @ step + network.bias[direction, :, 0], 3
            )
            hidden_proj = np.split(network.recurrent[direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            yield (
                state := (1 - update) * state
                + update * np.tanh(input_proj[2] + reset * hidden_proj[2])
            )

    hidden_states = np.hstack(
        [list(run_gru(0, inputs[..., 0])), list(run_gru(1, inputs[::-1, :, 0]))[::-1]]
    )
    attention = np.exp(hidden_states @ network.attention)
    logit = (
        network.output @ (attention @ hidden_states / attention.sum())
        + network.output_bias[0]
    )
    assert network.forward(inputs, mask)[0][0] == pytest.approx(logit)


def test_sample_keeps_comments_with_shared_footer_and_downweights_near_duplicates():
    comments = [f"{prose(i, 20)} {prose(-5000, 200)}" for i in range(1000)]
    near_duplicates = [f"{prose(-6000, 400)} {i}" for i in range(10)]
    labels_df = make_df(LABEL_SCHEMA, [(i, int(i >= 1000)) for i in range(1010)])
    sample = collect_tuples(
        toxicity.build_training_sample(
            documents(*comments, *near_duplicates), labels_df, 8000
        ),
        "toxic",
        "weight",
    )
    non_toxic, toxic = (
        sum(weight for label, weight in sample if label == target) for target in (0, 1)
    )
    assert len(sample) == 1010
    assert (non_toxic, toxic) == pytest.approx(
        (100 * toxicity.FULL_WEIGHT, toxicity.FULL_WEIGHT), rel=0.1
    )


def test_training_reads_every_window_regardless_of_fetch_size(monkeypatch):
    texts = [prose(0, 5000), *map(prose, range(1, 64))]
    window_counts = []
    window_logits = toxicity._window_logits

    def count_windows(network, vectors, windows):
        window_counts.append(len(windows))
        return window_logits(network, vectors, windows)

    for name, value in {
        "_MIN_STEPS": 1,
        "_TOXIC_DRAWS": 0,
        "_window_logits": count_windows,
    }.items():
        monkeypatch.setattr(toxicity, name, value)
    training_dfs = documents(*texts), make_df(
        LABEL_SCHEMA, [(i, i % 2) for i in range(64)]
    )
    baseline = fit_toxicity_model(*training_dfs)
    assert (
        sum(window_counts)
        == len(TokenizedTexts.of(pa.array(texts)).windows()[0])
        > 64 + 30
    )
    monkeypatch.setattr(toxicity, "_BYTES_PER_FETCH", 1)
    chunked = fit_toxicity_model(*training_dfs)
    assert all(
        map(
            np.array_equal,
            [chunked.embeddings, *chunked.network],
            [baseline.embeddings, *baseline.network],
        )
    )


def test_detects_unseen_spelling_anywhere_in_long_text(model):
    text = prose(7, 5000)
    scores = score_texts(
        pa.array(
            [f"{text} SNARGLEZ!", f"Snarglez {text}", f"{text} snarglez {text}", text]
        ),
        model,
    )
    assert (scores >= 0.7).tolist() == [True, True, True, False]


def test_scores_are_independent_of_batching(model):
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    single_row_scores = [
        score_texts(texts[row : row + 1], model)[0] for row in range(len(texts))
    ]
    assert score_texts(texts, model) == pytest.approx(single_row_scores, abs=1e-5)


def test_handles_null_texts_duplicate_rows_and_null_ids(model):
    documents_df = make_df(
        DOCUMENT_SCHEMA,
        [(None, f"{prose(1)} snarglea"), (1, None), (1, None), (2, "?!")],
    )
    scores_df = documents_df.select("doc_id", toxicity_score("text", model))
    assert collect_tuples(scores_df) == [
        (None, pytest.approx(1, abs=0.3)),
        (1, 0),
        (1, 0),
        (2, 0),
    ]


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_empty_or_single_class_training_data_gives_constant_score(labels, score):
    documents_df = documents(*["some words"] * len(labels))
    model = fit_toxicity_model(documents_df, make_df(LABEL_SCHEMA, labels))
    assert score_texts(pa.array(["some words", "others"]), model) == pytest.approx(
        [score] * 2, abs=0.01
    )
    assert len(
        collect_tuples(documents_df.select(toxicity_score("text", model)))
    ) == len(labels)
