"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010), for many short documents.

Each iteration is one Spark job over all documents: tasks infer each document's topic distribution and compute expected
topic-term counts, which Spark sums by term. MLlib runs the same steps one document at a time, which for a dozen words
is nearly all overhead; here tasks vectorize over documents of similar length. The driver holds only topic-term matrices.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count

from shelfspark.scratch import checkpoint_with_metrics, release_checkpoints
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A document converges once the mean change in gamma is below the tolerance. Iteration n has learning rate (1 + n) ** -decay.
_TOLERANCE, _DECAY = 1e-3, 0.51

# Bound task memory: the input bytes sorted by document length at once, and the terms per vectorized block.
_BYTES_PER_SORT = 8 << 20
_TERMS_PER_BLOCK = 1 << 17


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma with three recurrence steps and a continued fraction. The error is below 0.00001."""
    shifted = x + 2.5
    return (
        np.log(shifted + 1 / (24 * shifted + 3.7 / shifted))
        - 1 / x
        - 1 / (x + 1)
        - 1 / (x + 2)
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    return (_digamma(1.0001 * x) - _digamma(0.9999 * x)) / (0.0002 * x)


def _relative_probabilities(log_probs: np.ndarray) -> np.ndarray:
    """Return each topic's probability relative to the most likely one, clipped so that a product of two cannot underflow."""
    return np.exp(np.maximum(log_probs - log_probs.max(axis=0), -32), dtype=np.float32)


def _newton_step(prior: np.ndarray, mean_log_theta: np.ndarray) -> np.ndarray:
    """Return a Newton step towards the maximum-likelihood Dirichlet prior of the document-topic distributions."""
    gradient = mean_log_theta - _digamma(prior) + _digamma(prior.sum())
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    return (correction - gradient) / hessian_diag


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= _BYTES_PER_SORT:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _blocks(
    terms: pa.ListArray, weights: pa.ListArray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield padded blocks of documents, longest first, as (document indices, terms, weights).

    Terms and weights are indexed by (position, document). Padding has zero weight.
    """
    lengths = terms.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")
    flat = [column.flatten().to_numpy() for column in (terms, weights)]
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])[:, None]
        doc_indices, remaining = np.split(
            remaining, [max(_TERMS_PER_BLOCK // len(positions), 1)]
        )
        block_terms, block_weights = (
            values.take(offsets[doc_indices] + positions, mode="clip")
            for values in flat
        )
        yield doc_indices, block_terms, block_weights * (
            positions < lengths[doc_indices]
        )


class TopicModel(NamedTuple):
    """An LDA model: relative topic-term probabilities (`odds`) and the document-topic Dirichlet `prior`."""

    odds: np.ndarray
    prior: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, prior: np.ndarray) -> Self:
        """Build a model from smoothed topic-term `counts`."""
        return cls(
            _relative_probabilities(
                _digamma(counts) - _digamma(counts.sum(axis=1, keepdims=True))
            ),
            prior.astype(np.float32),
        )

    def _settled(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Run the E-step to convergence and return gamma: the prior plus the assigned term weight, by topic and document."""
        odds = self.odds.take(terms, axis=1)
        doc_indices = np.arange(terms.shape[1])
        final_gamma, gamma = np.ones((2, len(self.prior), len(doc_indices)), np.float32)
        # Widen the tolerance for very long documents, which cannot converge beyond their rounding error.
        tolerance = _TOLERANCE + np.finfo(np.float32).eps * len(
            terms
        ) ** 0.5 * weights.sum(axis=0)
        while len(doc_indices):
            is_active = np.ones(len(doc_indices), bool)
            while 2 * np.count_nonzero(is_active) > len(doc_indices):
                topic_probs = _relative_probabilities(_digamma(gamma))
                scaled_weights = weights / np.einsum("kpt,kt->pt", odds, topic_probs)
                delta = (
                    self.prior[:, None]
                    + topic_probs * np.einsum("kpt,pt->kt", odds, scaled_weights)
                    - gamma
                )
                gamma += delta * is_active
                is_active &= np.abs(delta).sum(axis=0) > len(delta) * tolerance
            final_gamma[:, doc_indices] = gamma
            state = (doc_indices, odds, weights, gamma, tolerance)
            doc_indices, odds, weights, gamma, tolerance = (
                values.compress(is_active, axis=-1) for values in state
            )
        return final_gamma

    def count_uses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a row per `term` with its expected count per topic. A final sentinel term holds the summed log topic proportions."""
        num_topics, vocabulary_size = self.odds.shape
        counts = np.zeros((num_topics, vocabulary_size))
        log_theta_sum = np.zeros(num_topics)
        for batch in _coalesce_batches(batches):
            for _, terms, weights in _blocks(batch["terms"], batch["weights"]):
                gamma = self._settled(terms, weights)
                log_theta = _digamma(gamma) - _digamma(gamma.sum(axis=0))
                log_theta_sum += log_theta.sum(axis=1, dtype=np.float64)
                responsibilities = (
                    self.odds.take(terms, axis=1)
                    * _relative_probabilities(log_theta)[:, None]
                )
                responsibilities *= weights / responsibilities.sum(axis=0)
                for topic_counts, responsibility in zip(counts, responsibilities):
                    topic_counts += np.bincount(
                        terms.ravel(), responsibility.ravel(), vocabulary_size
                    )
        seen_terms = np.append(np.flatnonzero(counts.any(axis=0)), vocabulary_size)
        stats = np.column_stack([counts, log_theta_sum]).take(seen_terms, axis=1)
        yield pa.record_batch(
            {
                "term": seen_terms,
                **{f"topic_{topic}": column for topic, column in enumerate(stats)},
            }
        )

    def mix(self, terms: Column | str, weights: Column | str) -> Column:
        """Return each document's topic distribution. Every document must have at least one term."""

        @arrow_udf("array<double>")
        def infer_distribution(terms: pa.Array, weights: pa.Array) -> pa.Array:
            distributions = np.empty((len(terms), len(self.prior)))
            for doc_indices, *block in _blocks(terms, weights):
                distributions[doc_indices] = self._settled(*block).T
            distributions /= distributions.sum(axis=1, keepdims=True)
            return pa.ListArray.from_arrays(
                np.arange(len(terms) + 1) * len(self.prior), distributions.ravel()
            )

        return infer_distribution(terms, weights)


def fit_topics(
    documents: DataFrame,
    vocabulary_size: int,
    num_topics: int,
    num_iterations: int,
    seed: int,
) -> TopicModel:
    """Fit the topics and the prior, scanning all `documents` in every iteration.

    Each document needs a non-empty `terms` array of indices below `vocabulary_size`, and matching float `weights`.
    """
    documents, (num_documents,) = checkpoint_with_metrics(
        documents.select("terms", "weights"), count("*")
    )
    topic_columns = [f"topic_{topic}" for topic in range(num_topics)]
    schema = ", ".join(["term bigint", *[f"{name} double" for name in topic_columns]])
    counts = np.random.default_rng(seed % 2**64).gamma(
        100, 1 / 100, (num_topics, vocabulary_size)
    )
    prior = np.full(num_topics, 1 / num_topics)
    for iteration in range(1, num_iterations + 1):
        term_totals = (
            documents.mapInArrow(TopicModel.of(counts, prior).count_uses, schema)
            .groupBy("term")
            .sum(*topic_columns)
        )
        terms, *columns = (
            column.to_numpy() for column in term_totals.toArrow().columns
        )
        stats = np.zeros((num_topics, vocabulary_size + 1))
        stats[:, terms] = columns
        learning_rate = (1 + iteration) ** -_DECAY
        counts += learning_rate * (stats[:, :-1] + 1 / num_topics - counts)
        candidate_prior = prior + learning_rate * _newton_step(
            prior, stats[:, -1] / num_documents
        )
        prior = candidate_prior if (candidate_prior > 0).all() else prior
    release_checkpoints(documents)
    return TopicModel.of(counts, prior)
