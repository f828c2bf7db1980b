"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping labelling functions vote on every document, `label_model` estimates each function's accuracy from those
votes, and its posterior labels train a linear scorer on hashed features (Ratner et al., "Data Programming", 2016).
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, broadcast, col, expr, size, when

from shelfspark.llm.batches import iter_bounded_slices, sigmoid, iter_text_slices
from shelfspark.llm.documents import (
    sample_distinct_rows,
    repartition_for_python,
    read_corpus_table,
    sanitize_utf8,
)
from shelfspark.llm.label_model import LabelModel, fit_label_model
from shelfspark.llm.text_features import (
    ELONGATED_WORD_BUCKET,
    FEATURE_BITS,
    MEASURES,
    SparseFeatures,
    extract_hashed_features,
    compute_text_measures,
)
from shelfspark.scratch import checkpoint, release_checkpoints
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

# SQL predicates over a text's measures: true votes good, false votes bad, and null abstains. They are intended for
# prose in languages with space-delimited words.
LABELING_FUNCTIONS = {
    "mostly_plain": "plain_words >= 0.6",
    "few_symbols": "symbol_words <= 0.2",
    "no_shouting": "CASE WHEN words >= 3 THEN capital_words <= 0.4 END",
    "no_stutter": "CASE WHEN words >= 4 THEN echoed_words <= 0.25 END",
    "no_stuffing": "CASE WHEN words >= 10 THEN commonest_word <= 0.3 END",
    "varied_phrases": "CASE WHEN words >= 5 THEN distinct_pairs >= least(0.6, 30 / sqrt(words)) END",
    "function_words": "CASE WHEN words >= 20 THEN short_words >= 0.1 END",
    "sentence_lengths": "CASE WHEN words >= 30 THEN sentence_ends BETWEEN 0.01 AND 0.4 END",
    "finished_lines": "closed_lines >= 0.3",
}
MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.5

_STEPS = 400
_BATCH_SIZE = 128
_LEARNING_RATE = 1.5
_MOMENTUM = 0.9

# The training sample may have no text like 'aaaaaaaa...', so elongated words are initialised to this weight, not 0.
_ELONGATED_WORD_WEIGHT = -6.0

# Approximate number of 8-byte features fetched at a time in training. Bounds driver memory without affecting weights.
_FEATURES_PER_FETCH = 1 << 23


class QualityModel(NamedTuple):
    """The scorer's per-bucket weights and bias, and the label model that produced its training labels."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel


def _with_votes(texts: DataFrame, labeling_functions: Mapping[str, str]) -> DataFrame:
    """Filter out rows with blank `text` and add a `votes` array with one vote per labelling function."""

    @arrow_udf(", ".join(f"{name} double" for name in MEASURES))
    def compute_measures(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_text_measures(text_slice)
                for text_slice in iter_text_slices(batch)
            ]
        )

    votes = [
        when(predicate, 1).when(~predicate, -1).otherwise(0)
        for predicate in map(expr, labeling_functions.values())
    ]
    with_measures = texts.withColumn("measures", compute_measures("text")).select(
        *texts.columns, "measures.*"
    )
    return with_measures.filter(col("text").rlike(r"[^\x00-\x20]")).select(
        *texts.columns, array(*votes).alias("votes")
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    rows, buckets, values = extract_hashed_features(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([buckets, values], ["bucket", "value"])
    )


def _vote_matrix(table: pa.Table, labeling_functions: Mapping[str, str]) -> np.ndarray:
    return np.array(table["votes"].to_pylist()).reshape(-1, len(labeling_functions))


def _predict_probabilities(
    features: SparseFeatures, row_count: int, weights: np.ndarray, bias: float
) -> np.ndarray:
    return sigmoid(
        bias
        + np.bincount(
            features.rows, weights[features.buckets] * features.values, row_count
        )
    )


def _fetch_features(
    sample: DataFrame, sample_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature buckets and values for `sample_ids` (the `draw` column) in order, fetching each row only once."""
    requested_ids = sample.sparkSession.createDataFrame(
        pa.table({"draw": np.unique(sample_ids)})
    )
    feature_table = (
        sample.join(broadcast(requested_ids), "draw", "left_semi")
        .select("draw", "features")
        .toArrow()
    )
    features_by_id = {}
    for batch in feature_table.to_batches():
        ends = batch["features"].value_lengths().to_numpy().cumsum()
        buckets, values = (
            np.split(np.asarray(field), ends)
            for field in batch["features"].flatten().flatten()
        )
        features_by_id.update(zip(batch["draw"].to_pylist(), zip(buckets, values)))
    yield from (features_by_id[sample_id] for sample_id in sample_ids.tolist())


def _fit_scorer(
    sample: DataFrame, index: pa.Table, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels using stochastic gradient descent with momentum.

    `index` holds the sample id (`draw`) and feature count (`size`) for each target. If the sample is too large to
    collect at once, it is fetched lazily in slices as training proceeds.
    """
    sample_ids = index["draw"].to_numpy()
    sizes = index["size"].to_numpy()
    batches = np.random.default_rng(0).integers(
        len(targets), size=(_STEPS if len(targets) else 0, _BATCH_SIZE)
    )
    order = batches.ravel()
    fetch_slices = (
        [slice(None)]
        if sizes.sum() <= _FEATURES_PER_FETCH
        else iter_bounded_slices(sizes[order], _FEATURES_PER_FETCH)
    )
    features = (
        vector
        for fetch_slice in fetch_slices
        for vector in _fetch_features(sample, sample_ids[order[fetch_slice]])
    )

    parameters, velocity = np.zeros((2, (1 << FEATURE_BITS) + 1), np.float32)
    parameters[ELONGATED_WORD_BUCKET] = _ELONGATED_WORD_WEIGHT
    for batch in batches:
        velocity *= _MOMENTUM
        for target, (buckets, values) in zip(targets[batch], features):
            error = (
                sigmoid(
                    parameters[-1] + (parameters[buckets] * values).sum(dtype=float)
                )
                - target
            ) / _BATCH_SIZE
            velocity[buckets] += np.float32(error) * values
            velocity[-1] += error
        parameters -= _LEARNING_RATE * velocity
    return parameters[:-1], float(parameters[-1])


def fit_quality_model(
    documents: DataFrame,
    labeling_functions: Mapping[str, str] = LABELING_FUNCTIONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit the label model on the votes of all documents, and the scorer on at most `max_training_rows` distinct texts.

    Spark aggregates the votes into a count per pattern, giving at most 3**n patterns for n labelling functions. Blank
    texts are excluded; if no texts remain, the model scores any text of ordinary words as 0.5.
    """
    texts = documents.select(sanitize_utf8("text").alias("text"))
    patterns = (
        _with_votes(repartition_for_python(texts), labeling_functions)
        .groupBy("votes")
        .count()
        .orderBy("votes")
        .toArrow()
    )
    label_model = fit_label_model(
        _vote_matrix(patterns, labeling_functions), patterns["count"].to_numpy()
    )

    @arrow_udf("array<struct<bucket: int, value: float>>")
    def extract_features(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_feature_lists(text_slice) for text_slice in iter_text_slices(batch)]
        )

    with_features = sample_distinct_rows(texts, max_training_rows).withColumn(
        "features", extract_features("text")
    )
    sample = checkpoint(_with_votes(with_features, labeling_functions).drop("text"))
    index = (
        sample.select("draw", "votes", size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    weights, bias = _fit_scorer(
        sample, index, label_model.posterior(_vote_matrix(index, labeling_functions))
    )
    release_checkpoints(sample)
    return QualityModel(weights, bias, label_model)


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that the full text is good. Null or blank texts score 0; equal texts score the same."""
    weights, bias = model.weights, model.bias

    def score_slice(texts: pa.Array) -> np.ndarray:
        features = extract_hashed_features(texts)
        return _predict_probabilities(features, len(texts), weights, bias) * (
            np.bincount(features.rows, minlength=len(texts)) > 0
        )

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [score_slice(text_slice) for text_slice in iter_text_slices(batch)]
            )
        )

    return score(sanitize_utf8(text))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least `threshold`. If no `model` is given, fit one on the input documents.

    Scores depend only on the full text, so ids may be null or duplicated. All columns are preserved. Empty input
    returns no rows.
    """
    return documents.filter(
        quality_score("text", model or fit_quality_model(documents)) >= threshold
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score each document's quality and flag whether it meets `threshold`."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(documents, max_training_rows=max_training_rows)
    scored = repartition_for_python(documents).select(
        "doc_id", quality_score("text", model).alias("score")
    )
    return scored.withColumn("kept", col("score") >= threshold)
