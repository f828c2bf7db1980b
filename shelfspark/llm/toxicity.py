"""Toxicity scoring with a bidirectional GRU and attention pooling, applied to overlapping windows of each text.

Each word is represented by a word embedding and a character n-gram embedding. Both are initialised to zero and learned
by backpropagation. The vocabulary is limited to words and n-grams that occur in several toxic training documents and
few non-toxic ones; all other embeddings stay zero, which prevents overfitting to a few dozen toxic examples. A text's
score is the maximum over its windows, so a toxic passage counts regardless of its position or the text's length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    count,
    crc32,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    xxhash64,
)

from shelfspark.llm.batches import (
    SLICE_BYTES,
    iter_bounded_slices,
    sigmoid,
    iter_text_slices,
)
from shelfspark.llm.documents import (
    sample_distinct_rows,
    repartition_for_python,
    read_corpus_table,
    sanitize_utf8,
)
from shelfspark.llm.gru import Adam, Network
from shelfspark.llm.word_inputs import BUCKET_BITS, TokenizedTexts, WordFeatures
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.scratch import checkpoint
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TRAINING_ROWS = 8000
THRESHOLD = 0.7
# Sample weight of a fully unique text. Integer weights make sums independent of aggregation order.
FULL_WEIGHT = 1 << 16

_EMBEDDING_SIZE, _UNITS = 2, 8
_MIN_STEPS = 200
_ROWS_IN_TURN = 32
_TOXIC_DRAWS = 7
_LEARNING_RATE = 0.08
_EMBEDDING_RATE = 0.5
# Warm up the network's learning rate while the embeddings are still too small to carry any signal.
_WARM_UP_STEPS = 20
# Embedding updates are proportional to the current value plus the seed, and embeddings are clipped to the limit.
_EMBEDDING_SEED, _EMBEDDING_LIMIT = 0.0075, 3.0
# Fraction of the sample's row limit reserved for toxic documents.
_TOXIC_SHARE = 0.25
_ROTATED_SHARE = 0.3
# Fraction of words treated as out-of-vocabulary in training, so the network also learns to use character n-grams.
_UNKNOWN_SHARE = 0.25
# Fraction of words masked entirely, so the network keeps learning rarer words that co-occur with known ones.
_DROPOUT_RATE = 0.1
_WINDOWS_PER_PASS = 512
# Label noise rate assumed by the loss, so mislabelled examples do not teach the network spurious words.
_LABEL_NOISE = 0.02
# Smoothing pseudo-count of non-toxic occurrences added to every bucket.
_PRIOR_COUNT = 3
# Minimum fraction of toxic occurrences for a bucket to enter the vocabulary, excluding the first toxic occurrence.
_MIN_TOXIC_SHARE = 0.45
# Approximate bytes of the sample fetched at a time. This bounds driver memory without affecting the learned weights.
_BYTES_PER_FETCH = 64 << 20


class ToxicityModel(NamedTuple):
    """An embedding table indexed by hash bucket, and the network that takes its embeddings as input."""

    embeddings: np.ndarray
    network: Network


def _count_buckets_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count bucket occurrences by label. Each distinct word counts once per document, weighted by `weight`."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for row, (label, weight) in enumerate(
            zip(batch["toxic"].to_pylist(), batch["weight"].to_pylist())
        ):
            np.add.at(
                counts[label],
                WordFeatures.of(
                    TokenizedTexts.of(batch["text"][row : row + 1]).distinct
                ).buckets,
                weight,
            )
    buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": buckets, "harmless": counts[0, buckets], "toxic": counts[1, buckets]}
    )


def _vocabulary(sample: DataFrame) -> np.ndarray:
    """Return a mask of the hash buckets whose embeddings are trainable."""
    counts = sample.mapInArrow(
        _count_buckets_by_label, "bucket bigint, harmless bigint, toxic bigint"
    )
    discounted_toxic = F.sum("toxic") - FULL_WEIGHT
    toxic_ratio = discounted_toxic / (
        discounted_toxic + F.sum("harmless") + _PRIOR_COUNT * FULL_WEIGHT
    )
    selected = (
        counts.groupBy("bucket")
        .agg(toxic_ratio.alias("share"))
        .filter(col("share") >= _MIN_TOXIC_SHARE)
    )
    vocabulary = np.zeros(1 << BUCKET_BITS, bool)
    vocabulary[selected.toArrow()["bucket"].to_numpy()] = True
    return vocabulary


def _sample_window_rotations(
    windows: np.ndarray, inputs: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that rotate random windows to put the highest-activation word first or last, an otherwise rare case."""
    lengths = (windows >= 0).sum(axis=1, keepdims=True)
    positions = np.arange(windows.shape[1])
    draws = rng.random((len(windows), 1))
    edge_shifts = inputs.sum(axis=2).argmax(axis=1, keepdims=True) + (
        draws < _ROTATED_SHARE / 2
    )
    shifts = edge_shifts * (draws < _ROTATED_SHARE)
    return np.arange(len(windows))[:, None], np.where(
        windows >= 0, (positions + shifts) % np.maximum(lengths, 1), positions
    )


def _window_logits(
    network: Network, vectors: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Compute one logit per window. Windows hold row indices into `vectors`, padded with -1."""
    batches = (
        windows[start : start + _WINDOWS_PER_PASS].T
        for start in range(0, len(windows), _WINDOWS_PER_PASS)
    )
    return np.concatenate(
        [
            network.forward(vectors.take(batch, axis=0).mT, batch >= 0)[0]
            for batch in batches
        ]
    )


def build_training_schedule(
    labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and loss weights of the mini-batch for each training step.

    All rows are used, with normalised weights, for enough shuffled epochs to reach the minimum step count. To handle
    class imbalance, each step also oversamples toxic rows in proportion to their weights, with a loss weight of 1.
    """
    rng = np.random.default_rng(0)
    toxic_rows = np.flatnonzero(labels)
    num_steps = max(_MIN_STEPS, -(-len(labels) // _ROWS_IN_TURN))
    epochs = [
        rng.permutation(len(labels))
        for _ in range(-(-num_steps * _ROWS_IN_TURN // len(labels)))
    ]
    base_rows = np.resize(np.concatenate(epochs), (num_steps, _ROWS_IN_TURN))
    oversampled = rng.choice(
        toxic_rows,
        (num_steps, _TOXIC_DRAWS),
        p=weights[toxic_rows] / weights[toxic_rows].sum(),
    )
    return np.hstack([base_rows, oversampled]), np.hstack(
        [weights[base_rows] / weights.mean(), np.ones(oversampled.shape)]
    )


def _fetch_training_batches(
    examples: DataFrame, schedule: np.ndarray, index: pa.Table
) -> Iterator[pa.Table]:
    """Yield the mini-batch for each step. A sample too large to collect at once is fetched lazily in chunks."""
    keys = index["draw"].to_numpy()
    sizes = index["size"].to_numpy()
    chunks = iter_bounded_slices(sizes[schedule].sum(axis=1), _BYTES_PER_FETCH)
    for chunk in [slice(None)] if sizes.sum() <= _BYTES_PER_FETCH else chunks:
        chunk_keys = examples.sparkSession.createDataFrame(
            pa.table({"draw": np.unique(keys[schedule[chunk]])})
        )
        fetched = examples.join(broadcast(chunk_keys), "draw", "left_semi").toArrow()
        row_by_key = {key: row for row, key in enumerate(fetched["draw"].to_pylist())}
        for batch_keys in keys[schedule[chunk]].tolist():
            yield pa.concat_tables(
                fetched.slice(row_by_key[key], 1) for key in batch_keys
            ).combine_chunks()


def _update_embeddings(
    embeddings: np.ndarray, buckets: np.ndarray, gradients: np.ndarray
) -> None:
    """Apply an exponentiated gradient update (Kivinen and Warmuth, 1997), favouring features many examples support."""
    factors = np.exp(_EMBEDDING_RATE * np.minimum(-gradients, 1))
    updated = (embeddings[:, buckets] + _EMBEDDING_SEED) * factors - _EMBEDDING_SEED
    embeddings[:, buckets] = updated.clip(0, _EMBEDDING_LIMIT)


def _train_step(
    model: ToxicityModel,
    optimiser: Adam,
    vocabulary: np.ndarray,
    batch: pa.Table,
    loss_weights: np.ndarray,
    lr_scale: float,
) -> None:
    """Run one training step, using each document's maximum window logit to predict its label.

    The forward pass covers every window, but gradients flow only through the highest-scoring one.
    """
    rng = np.random.default_rng(optimiser.steps)
    tokenized = TokenizedTexts.of(batch["text"].chunk(0))
    features, (text_indices, windows) = (
        WordFeatures.of(tokenized.distinct),
        tokenized.windows(),
    )
    vectors = np.pad(features.embedded(model.embeddings).T, [(0, 1), (0, 0)])
    logit_order = np.lexsort(
        [-_window_logits(model.network, vectors, windows), text_indices]
    )
    windows = windows[logit_order[np.searchsorted(text_indices, np.arange(len(batch)))]]

    windows = windows[_sample_window_rotations(windows, vectors[windows], rng)]
    inputs, word_ids = vectors[windows], windows.T
    inputs[..., :_EMBEDDING_SIZE] *= rng.random((*windows.shape, 1)) >= _UNKNOWN_SHARE
    inputs *= rng.random((*windows.shape, 1)) >= _DROPOUT_RATE
    logits, cache = model.network.forward(
        np.ascontiguousarray(inputs.transpose(1, 2, 0)), word_ids >= 0, training=True
    )
    errors = sigmoid(logits) - batch["toxic"].to_numpy()
    d_logits = (
        loss_weights * errors * (1 - abs(errors)) / (1 - abs(errors) + _LABEL_NOISE)
    )
    gradients, d_inputs = model.network.backward(
        cache, (d_logits / len(batch)).astype(np.float32)
    )
    optimiser.step(gradients, _LEARNING_RATE * lr_scale)

    # Rescale so that each window's largest word gradient matches the window's error, even when attention is diffuse.
    d_inputs = (
        d_inputs
        * abs(d_logits)
        / (abs(d_inputs).max(axis=0) + np.finfo(np.float32).tiny)
    )
    d_vectors = [
        np.bincount(word_ids.ravel() + 1, grad.ravel(), len(vectors))[1:]
        for grad in d_inputs.swapaxes(0, 1)
    ]
    _update_embeddings(
        model.embeddings, *features.bucket_gradients(np.array(d_vectors), vocabulary)
    )


def _learning_rate_schedule(num_steps: int) -> np.ndarray:
    return (
        np.linspace(1, 0.05, num_steps)
        * np.minimum(np.arange(num_steps) / _WARM_UP_STEPS, 1) ** 2
    )


def _compute_uniqueness_weights(sample: DataFrame) -> DataFrame:
    """Compute a `weight` per `draw`: the mean of `FULL_WEIGHT` / document frequency over the text's five-word shingles.

    As a result, n duplicates together weigh as much as one text, and boilerplate such as a common footer adds little.
    """
    shingles = regexp_extract_all("text", lit(r"(?<!\S)(?=((?:\S++\s++){4}\S++))"))
    exploded = sample.select(
        "draw",
        explode(array_append(array_distinct(shingles), col("text"))).alias("shingle"),
    )
    # Each shingle's window partition is bounded by the sample's row count.
    doc_freq = count("*").over(Window.partitionBy("shingle"))
    weighted = exploded.withColumn("shingle", xxhash64("shingle")).withColumn(
        "share", ceil(FULL_WEIGHT / doc_freq)
    )
    return weighted.groupBy("draw").agg(ceil(avg("share")).alias("weight"))


def build_training_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` ids and return distinct (`text`, `toxic`) rows with a hash key `draw` and a `weight`.

    Ids are sampled first so that only the selected texts are shuffled. Near-duplicates split `FULL_WEIGHT` between
    them; otherwise every rare word in a heavily duplicated toxic text would look toxic.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    max_toxic_rows = int(max_rows * _TOXIC_SHARE)
    non_toxic = sample_distinct_rows(
        valid_labels.filter("toxic = 0"), max_rows - max_toxic_rows
    )
    sampled_labels = non_toxic.union(
        sample_distinct_rows(valid_labels.filter("toxic = 1"), max_toxic_rows)
    )
    texts = repartition_for_python(documents.select("doc_id", "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.select(sanitize_utf8("text").alias("text"), "toxic").distinct()
    sample = checkpoint(deduplicated.withColumn("draw", xxhash64("text", "toxic")))
    return repartition_for_python(sample).join(
        broadcast(
            checkpoint(_compute_uniqueness_weights(repartition_small_input(sample)))
        ),
        "draw",
    )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train on the full text of up to `max_training_rows` documents that appear in `labels` (`doc_id`, `toxic`).

    Label rows with nulls are dropped, and rows and texts are deduplicated per label. If either class is missing, as
    with empty input, the model predicts a constant: near 1 if all labels are toxic, otherwise near 0. A word or n-gram
    is learned only if it occurs in at least four distinct toxic texts. Other columns are ignored.
    """
    sample = build_training_sample(documents, labels, max_training_rows)
    size = octet_length("text").cast("bigint").alias("size")
    index = sample.select("draw", "toxic", "weight", size).toArrow().sort_by("draw")
    network = Network.random(2 * _EMBEDDING_SIZE, _UNITS, np.random.default_rng(0))
    model = ToxicityModel(
        np.zeros((_EMBEDDING_SIZE, 1 << BUCKET_BITS), np.float32), network
    )
    is_toxic = index["toxic"].to_numpy()
    if len(set(is_toxic)) < 2:
        network.output[:], network.output_bias[:] = 0, 5 if is_toxic.any() else -5
        return model
    schedule, loss_weights = build_training_schedule(
        is_toxic, index["weight"].to_numpy()
    )
    non_toxic_weight, toxic_weight = np.bincount(
        is_toxic[schedule].ravel(), loss_weights.ravel()
    )
    network.output_bias[:] = np.log(toxic_weight / non_toxic_weight)
    optimiser = Adam(network)
    vocabulary = _vocabulary(sample)
    for step_args in zip(
        _fetch_training_batches(sample, schedule, index),
        loss_weights,
        _learning_rate_schedule(len(schedule)),
    ):
        _train_step(model, optimiser, vocabulary, *step_args)
    return model


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return the maximum window score for each text. Each distinct word is embedded only once."""
    tokenized = TokenizedTexts.of(texts)
    chunks = iter_text_slices(tokenized.distinct, SLICE_BYTES // 32)
    embedded = [WordFeatures.of(chunk).embedded(model.embeddings).T for chunk in chunks]
    vectors = np.ascontiguousarray(
        np.concatenate(
            [*embedded, np.zeros((1, model.network.input.shape[2]), np.float32)]
        )
    )
    text_indices, windows = tokenized.windows()
    logits = _window_logits(model.network, vectors, windows)
    max_logits = np.maximum.reduceat(
        logits, np.searchsorted(text_indices, np.arange(len(texts)))
    )
    return sigmoid(max_logits.astype(float)) * (np.diff(tokenized.bounds) > 0)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Score how likely the full text is to be toxic, from 0 to 1. Null texts and texts without words score 0.

    Identical texts get identical scores, no other column is read, and empty input produces empty output.
    """

    @arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    score_texts(chunk, model)
                    for chunk in iter_text_slices(batch, 4 * SLICE_BYTES)
                ]
            )
        )

    return score(sanitize_utf8(text))


def document_toxicity(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity_model(documents, labels.filter(~held_out), max_training_rows)
    scored = repartition_for_python(documents.select("doc_id", "text")).withColumn(
        "score", toxicity_score("text", model)
    )
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
