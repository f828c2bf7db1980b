"""Importance resampling on hashed n-grams, to select documents that resemble a target dataset.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The first pass counts corpus and
target features per hash bucket. The log ratios of the bucket probabilities are stored in an array, so the second pass
can score each document by array lookup, without a join. Adding Gumbel noise makes top-k selection equivalent to
sampling without replacement, and `sample_sort` computes exact ranks. Log ratios and scores are fixed-point integers in
thousandths, so summation order cannot affect the sample.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count_if, floor, ln

from shelfspark.concurrency import run_concurrently
from shelfspark.llm.batches import iter_text_slices
from shelfspark.llm.documents import (
    all_columns,
    repartition_for_python,
    read_corpus_table,
    sanitize_utf8,
    seeded_random_columns,
)
from shelfspark.llm.ngram_hashes import iter_ngram_checksums, split_words
from shelfspark.llm.sample_sort import sort_key, with_ranks
from shelfspark.operators.joins import join_in_place, lookup
from shelfspark.operators.sizing import fits_broadcast
from shelfspark.scratch import checkpoint, checkpoint_with_metrics
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

_FIXED_POINT_SCALE = 1000


@dataclass(frozen=True)
class ResamplingConfig:
    """Resampling settings. Features are n-grams of up to `longest_ngram` words, hashed into `buckets`. Of the documents
    with at least `min_words` words, `percent` are sampled, using noise derived from `seed` and the document id.
    """

    longest_ngram: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 25
    seed: int = 7

    def __post_init__(self):
        if (
            self.longest_ngram < 1
            or not 1 <= self.buckets <= 1 << 22
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                "longest_ngram must be positive, buckets from 1 to 2**22, and percent from 0 to 100"
            )


DEFAULT_RESAMPLING_CONFIG = ResamplingConfig()


def bucket_counts(
    texts: DataFrame, resampling: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG
) -> np.ndarray:
    """Count the features of the `text` column per hash bucket. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(resampling.buckets, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                for _, checksums in iter_ngram_checksums(
                    split_words(text_slice), resampling.longest_ngram
                ):
                    counts += np.bincount(
                        checksums % resampling.buckets, minlength=resampling.buckets
                    )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "features": counts[nonempty_buckets]}
        )

    partial_counts = repartition_for_python(
        texts.select(sanitize_utf8("text").alias("text"))
    ).mapInArrow(count_partition, "bucket long, features long")
    buckets, feature_counts = (
        partial_counts.groupBy("bucket").sum("features").toArrow().columns
    )
    totals = np.zeros(resampling.buckets, np.int64)
    totals[buckets.to_numpy()] = feature_counts.to_numpy()
    return totals


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Compute log(target probability / corpus probability) for each bucket, in thousandths and rounded down.

    Add-one smoothing avoids zero probabilities.
    """
    corpus, target = (counts + 1.0 for counts in (corpus_counts, target_counts))
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def fit_log_ratios(
    documents: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> np.ndarray:
    """Fit bucket log ratios on the full `text` column of both tables. An empty table has a uniform distribution."""
    count_jobs = [
        partial(bucket_counts, texts, resampling) for texts in (documents, target)
    ]
    return compute_bucket_log_ratios(
        *run_concurrently(documents.sparkSession, *count_jobs)
    )


def compute_text_weights(
    texts: pa.Array, log_ratios: np.ndarray, longest_ngram: int
) -> np.ndarray:
    """Return three rows: each text's word count, feature count and floored mean log ratio (0 if it has no features)."""
    words = split_words(texts)
    text_indices = np.arange(len(texts) + 1)
    feature_counts = log_ratio_sums = 0
    for ngram_text_indices, checksums in iter_ngram_checksums(words, longest_ngram):
        offsets = np.searchsorted(ngram_text_indices, text_indices)
        prefix_sums = np.concatenate(
            [[0], np.cumsum(log_ratios.take(checksums % len(log_ratios)))]
        )
        feature_counts = feature_counts + np.diff(offsets)
        log_ratio_sums = log_ratio_sums + np.diff(prefix_sums[offsets])
    return np.stack(
        [
            np.diff(words.bounds),
            feature_counts,
            log_ratio_sums // np.maximum(feature_counts, 1),
        ]
    )


def _gumbel_noise(seed: int) -> Column:
    (random_value,) = seeded_random_columns(seed, 1)
    return floor(-_FIXED_POINT_SCALE * ln(-ln((random_value + 0.5) / float(1 << 32))))


def compute_importance_scores(
    documents: DataFrame,
    log_ratios: np.ndarray,
    resampling: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_features`, `weight` and `score` (the weight plus Gumbel noise)."""

    @arrow_udf("n_words bigint, n_features bigint, weight bigint")
    def text_weights_udf(texts: pa.Array) -> pa.Array:
        results = np.hstack(
            [
                compute_text_weights(text_slice, log_ratios, resampling.longest_ngram)
                for text_slice in iter_text_slices(texts)
            ]
        )
        return pa.StructArray.from_arrays(
            list(results), ["n_words", "n_features", "weight"]
        )

    weighted = repartition_for_python(documents.select("doc_id", "text")).select(
        "doc_id", text_weights_udf(sanitize_utf8("text")).alias("found")
    )
    return weighted.select(
        "doc_id",
        "found.*",
        (col("found.weight") + _gumbel_noise(resampling.seed)).alias("score"),
    )


def rank_by_importance(
    documents: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Score rows against `target` with `compute_importance_scores` and add a 1-based `rank`, null if not sampled.

    The highest-scoring rows are sampled. Ties are broken by smallest id (nulls last), then by fewest features. Each row
    is counted and ranked individually, including duplicates; rows with the same id, including null, get the same noise.
    Null or empty texts have no features and weight 0, and texts are read in full regardless of length. Other columns
    are ignored. Empty input returns no rows, and an empty target favours the documents with the rarest features.
    """
    scores = compute_importance_scores(
        documents, fit_log_ratios(documents, target, resampling), resampling
    )
    is_eligible = col("n_words") >= resampling.min_words
    scores, (eligible_count,) = checkpoint_with_metrics(scores, count_if(is_eligible))
    order = sort_key(-col("score"), col("doc_id"), col("n_features"))
    ranked = with_ranks(
        scores.filter(is_eligible),
        order,
        limit=eligible_count * resampling.percent // 100,
    )
    return ranked.unionByName(scores.filter(~is_eligible), allowMissingColumns=True)


def resample(
    documents: DataFrame,
    target: DataFrame,
    resampling: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return the rows whose id is sampled by `rank_by_importance`, with all columns. Rows with null ids are excluded.

    Texts are never shuffled: the sampled ids are broadcast if they fit, and otherwise routed to the rows' partitions.
    """
    sampled_ids = checkpoint(
        rank_by_importance(documents, target, resampling)
        .dropna(subset="rank")
        .select("doc_id")
    )
    join_fn = lookup if fits_broadcast(sampled_ids) else join_in_place
    return join_fn(documents, sampled_ids, ["doc_id"], "left_semi").select(
        *all_columns(documents)
    )


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its similarity to the benchmark texts, and rank the sampled 25%."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_by_importance(documents, benchmark).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
