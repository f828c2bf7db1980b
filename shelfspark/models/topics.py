"""Topic modelling of reviews by latent Dirichlet allocation, without a lexicon.

Every word of every review is used, regardless of input size: feature hashing replaces a truncated vocabulary, and
very common words are down-weighted instead of being dropped as stop words.
"""

import math

import numpy as np
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    ln,
    posexplode,
    size,
    sort_array,
    struct,
    unwrap_udt,
)

from shelfspark.analysis.catalog import get_product_brands
from shelfspark.functions.text import words
from shelfspark.models.lda import fit_topics
from shelfspark.operators.ranking import top_per_group
from shelfspark.operators.sizing import repartition_small_input, with_costly_column
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints
from shelfspark.sources.inputs import read_tables

WORD_BUCKETS = 1 << 16
TRAINING_ITERATIONS = 15

# Words in more than this fraction of the reviews are down-weighted by their IDF, but never below the minimum weight.
_FILLER_SHARE, _MIN_WEIGHT = 0.02, 0.05
_MIX_SCHEMA = (
    "brand_key string, topic int, leading_words string, reviews bigint, share double"
)


def _with_weighted_features(term_counts: DataFrame) -> DataFrame:
    """Add `features`: the hashed word `counts`, scaled by clipped IDF to shift weight from common words to the rest."""
    idf_model = IDF(inputCol="counts").fit(term_counts)
    clipped_idf = np.clip(
        idf_model.idf.toArray() / -math.log(_FILLER_SHARE), _MIN_WEIGHT, 1
    )
    weights = Vectors.dense(
        clipped_idf / np.average(clipped_idf, weights=idf_model.docFreq)
    )
    return ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    ).transform(term_counts)


def _top_words_per_topic(
    doc_topics: DataFrame, overall_shares: tuple[float, ...], top_n: int
) -> DataFrame:
    """Return the `top_n` words per `topic`, favouring those that are both frequent and over-represented in it."""
    shares = array(*[avg(col("mix")[index]) for index in range(len(overall_shares))])
    relevance = (
        col("reviews")
        * col("share")
        * ln(col("share") / lit(list(overall_shares))[col("index")])
    )
    return (
        doc_topics.select(explode("words").alias("word"), "mix")
        .groupBy("word")
        .agg(count("*").alias("reviews"), shares.alias("shares"))
        .select("word", "reviews", posexplode("shares").alias("index", "share"))
        .transform(top_per_group, ["index"], [relevance.desc(), "word"], top_n)
        .groupBy((col("index") + 1).alias("topic"))
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "word")))["word"], " "
            ).alias("leading_words")
        )
    )


def brand_topic_mix(
    reviews: DataFrame,
    products: DataFrame,
    topics: int = 10,
    leading_words: int = 8,
    word_buckets: int = WORD_BUCKETS,
    updates: int = TRAINING_ITERATIONS,
    seed: int = 1,
) -> DataFrame:
    """Return one row per brand and topic, with the topic's top words and its mean `share` in the brand's `reviews`.

    Each of the `updates` is a full pass over the reviews. Reviews without any words have no topic and are excluded.
    """
    tokenized = with_costly_column(
        repartition_small_input(reviews.select("prd_id", "review_text")),
        "words",
        words("review_text"),
    )
    hashing_tf = HashingTF(
        numFeatures=word_buckets, inputCol="words", outputCol="counts"
    )
    term_counts = hashing_tf.transform(tokenized.filter(size("words") > 0))
    term_counts = checkpoint(
        term_counts.select("prd_id", array_distinct("words").alias("words"), "counts")
    )
    if term_counts.isEmpty():
        return reviews.sparkSession.createDataFrame([], _MIX_SCHEMA)
    sparse_vector = unwrap_udt("features")
    bag_of_words = {
        "terms": sparse_vector["indices"],
        "weights": sparse_vector["values"].cast("array<float>"),
    }
    weighted = _with_weighted_features(term_counts).withColumns(bag_of_words)
    model = fit_topics(weighted, word_buckets, topics, updates, seed)

    doc_topics = weighted.select(
        "prd_id", "words", model.mix("terms", "weights").alias("mix")
    )
    doc_topics, overall_shares = checkpoint_with_metrics(
        doc_topics, *[avg(col("mix")[index]) for index in range(topics)]
    )
    release_checkpoints(term_counts)
    shares = array(*[F.sum(col("mix")[index]) for index in range(topics)])
    return (
        doc_topics.groupBy("prd_id")
        .agg(count("*").alias("reviews"), shares.alias("shares"))
        .select("prd_id", "reviews", posexplode("shares").alias("index", "share"))
        .join(get_product_brands(products), "prd_id")
        .groupBy("brand_key", (col("index") + 1).alias("topic"))
        .agg(
            F.sum("reviews").alias("reviews"),
            (F.sum("share") / F.sum("reviews")).alias("share"),
        )
        .join(
            broadcast(
                checkpoint(
                    _top_words_per_topic(doc_topics, overall_shares, leading_words)
                )
            ),
            "topic",
        )
        .select("brand_key", "topic", "leading_words", "reviews", "share")
    )


@query
def review_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = 10,
    word_buckets: int = WORD_BUCKETS,
    updates: int = TRAINING_ITERATIONS,
) -> DataFrame:
    """Return the review topics with their top words, and each brand's topic distribution."""
    tables = read_tables(spark, data_dir, "reviews", "products")
    return brand_topic_mix(*tables, topics, word_buckets=word_buckets, updates=updates)
