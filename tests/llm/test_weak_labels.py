"""Compare quality scores with a reference built from DuckDB votes, per-document EM and dense logistic regression."""

from math import prod

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from shelfspark.llm import quality
from shelfspark.llm.text_features import (
    ELONGATED_WORD_BUCKET,
    extract_hashed_features,
    compute_text_measures,
)
from tests.support.tables import LazyTables, collect_tuples


def compute_votes(texts: list[str]) -> list[tuple[bool | None, ...]]:
    measures = pa.Table.from_struct_array(compute_text_measures(pa.array(texts)))
    with duckdb.connect() as connection:
        return (
            connection.from_arrow(measures)
            .project(", ".join(quality.LABELING_FUNCTIONS.values()))
            .fetchall()
        )


def reference_posteriors(votes: list[tuple[bool | None, ...]]) -> list[float]:
    def estimate_accuracy(lf_index: int, label: bool, prior: float) -> float:
        weighted_votes = [
            (row[lf_index], prob if label else 1 - prob)
            for row, prob in zip(votes, posteriors)
        ]
        correct_weight = sum(weight for vote, weight in weighted_votes if vote == label)
        return (correct_weight + 4 * prior) / (
            sum(weight for vote, weight in weighted_votes if vote is not None) + 4
        )

    def likelihood(row, label: bool, accuracies: list[float]) -> float:
        return prod(
            acc if vote == label else 1 - acc
            for vote, acc in zip(row, accuracies)
            if vote is not None
        )

    posteriors = [float(row.count(False) < 2) for row in votes]
    for _ in range(200):
        good_accs = [
            estimate_accuracy(lf_index, True, 0.95)
            for lf_index in range(len(quality.LABELING_FUNCTIONS))
        ]
        bad_accs = [
            max(estimate_accuracy(lf_index, False, 0.5), 1 - acc)
            for lf_index, acc in enumerate(good_accs)
        ]
        class_prior = (sum(posteriors) + 3) / (len(posteriors) + 4)
        joint_probs = [
            (
                class_prior * likelihood(row, True, good_accs),
                (1 - class_prior) * likelihood(row, False, bad_accs),
            )
            for row in votes
        ]
        posteriors = [p_good / (p_good + p_bad) for p_good, p_bad in joint_probs]
    return posteriors


def reference_dense_scores(texts: list[str], targets: np.ndarray) -> np.ndarray:
    rows, buckets, values = extract_hashed_features(pa.array(texts))
    unique_buckets, columns = np.unique(buckets, return_inverse=True)
    matrix = np.zeros((len(texts), len(unique_buckets) + 1))
    matrix[rows, columns], matrix[:, -1] = values, 1
    weights = np.append(
        quality._ELONGATED_WORD_WEIGHT * (unique_buckets == ELONGATED_WORD_BUCKET), 0
    )
    velocity = 0
    for batch in np.random.default_rng(0).integers(
        len(texts), size=(quality._STEPS, quality._BATCH_SIZE)
    ):
        errors = (1 / (1 + np.exp(-(matrix @ weights))) - targets) * np.bincount(
            batch, minlength=len(texts)
        )
        velocity = quality._MOMENTUM * velocity + errors @ matrix / len(batch)
        weights -= quality._LEARNING_RATE * velocity
    return 1 / (1 + np.exp(-(matrix @ weights)))


def test_scores_match_reference_label_model_and_dense_scorer(spark, test_data):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in LazyTables(test_data / "sf0.001")["documents"]
    }
    non_blank_texts = [text for text in texts.values() if text.strip()]
    labels = dict(
        zip(non_blank_texts, reference_posteriors(compute_votes(non_blank_texts)))
    )
    sample = sorted(labels, key=lambda text: xxh64_intdigest(text.encode(), 42))
    scores = dict(
        zip(
            sample,
            reference_dense_scores(sample, np.array([labels[text] for text in sample])),
        )
    )
    actual = dict(
        collect_tuples(
            quality.document_quality(spark, str(test_data / "sf0.001")),
            "doc_id",
            "score",
        )
    )
    assert actual == pytest.approx(
        {doc_id: scores.get(text, 0) for doc_id, text in texts.items()}, abs=1e-4
    )
