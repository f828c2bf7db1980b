"""Word co-occurrence networks at review level and sentence level.

Counts are exact and cover the full texts and vocabulary. Identical texts are deduplicated and weighted by their
count, and `count_pairs` avoids quadratic cost on very long texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    flatten,
    get,
    lit,
    ln,
    min_by,
    posexplode,
    sort_array,
    stack,
    struct,
    transform,
)

from shelfspark.analysis.sentiment import with_lexicon
from shelfspark.functions.text import sentences, words
from shelfspark.operators.joins import lookup
from shelfspark.operators.pairs import count_pairs, prepare_groups
from shelfspark.operators.sizing import fits_broadcast, repartition_small_input
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, checkpoint_concurrently, write_table
from shelfspark.sources.inputs import read_table, read_tables

MIN_COUNT = 5


def _deduplicate_texts(reviews: DataFrame, by_sentence: bool) -> DataFrame:
    """Return each distinct text with its number of `copies` and tokenized `parts` (its sentences or the full text)."""
    texts = reviews.filter(col("review_text").isNotNull()).groupBy("review_text")
    texts = repartition_small_input(
        texts.agg(F.min("review_id").alias("group_id"), count("*").alias("copies"))
    )
    parts = sentences("review_text") if by_sentence else array("review_text")
    return texts.select(
        "group_id", "copies", transform(parts, lambda part: words(part)).alias("parts")
    )


def _build_word_sets(
    texts: DataFrame,
    *extra_cols: str,
    score: Callable[[Column], Column] = lambda _: lit(0),
) -> DataFrame:
    """Prepare texts for `count_pairs`, with one word set per part; `score` receives the part's index."""

    def to_word_set(part: Column, index: Column) -> Column:
        return struct(
            sort_array(array_distinct(part)).alias("items"), score(index).alias("score")
        )

    return prepare_groups(
        texts.select(
            "group_id",
            "copies",
            transform("parts", to_word_set).alias("sets"),
            *extra_cols,
        )
    )


def _count_words(texts: DataFrame, words_col: Column, output_col: str) -> DataFrame:
    return (
        texts.withColumn("word", explode(words_col))
        .groupBy("word")
        .agg(F.sum("copies").alias(output_col))
    )


def _count_texts_per_word(word_sets: DataFrame) -> DataFrame:
    return _count_words(word_sets, array_distinct(flatten("sets.items")), "texts")


def _count_cooccurrences(word_sets: DataFrame, min_count: int) -> DataFrame:
    """Return the pairs from `count_pairs` with each word's document frequency as `texts_a` and `texts_b`."""
    edges, text_counts = checkpoint_concurrently(
        count_pairs(word_sets, min_count), _count_texts_per_word(word_sets)
    )
    # Find the skewed join keys of both endpoints in one pass; otherwise the second lookup would recompute the first.
    degrees = (
        edges.unpivot([], ["a", "b"], "end", "word").groupBy("end", "word").count()
    )
    if not fits_broadcast(text_counts):
        degrees = checkpoint(degrees)
    for endpoint in ("a", "b"):
        endpoint_degrees = degrees.filter(col("end") == endpoint).drop("end")
        edges = lookup(
            edges,
            text_counts.toDF(endpoint, f"texts_{endpoint}"),
            [endpoint],
            counts=endpoint_degrees,
        )
    return edges.withColumnsRenamed({"a": "word_a", "b": "word_b"})


def build_review_edges(reviews: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return word pairs that co-occur in at least `min_count` reviews, with their pointwise mutual information."""
    word_sets = _build_word_sets(_deduplicate_texts(reviews, by_sentence=False))
    total_texts = word_sets.filter(col("largest_set") > 0).agg(F.sum("copies")).scalar()
    expected_count = col("texts_a") / total_texts * col("texts_b")
    return _count_cooccurrences(word_sets, min_count).select(
        "word_a",
        "word_b",
        "together",
        "texts_a",
        "texts_b",
        ln(col("together") / expected_count).alias("pmi"),
    )


def build_review_nodes(reviews: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return each word's frequency, plus its degree, strength and strongest neighbour in `build_review_edges`."""
    word_sets = _build_word_sets(
        _deduplicate_texts(reviews, by_sentence=False), "parts"
    )
    edge_stats = (
        count_pairs(word_sets, min_count)
        .select(stack(lit(2), "a", "b", "b", "a").alias("word", "partner"), "together")
        .groupBy("word")
        .agg(
            count("*").alias("degree"),
            F.sum("together").alias("strength"),
            min_by("partner", struct(-col("together"), "partner")).alias("top_partner"),
        )
    )
    return (
        _count_words(word_sets, flatten("parts"), "occurrences")
        .join(_count_texts_per_word(word_sets), "word")
        .join(edge_stats, "word", "left")
        .fillna(0, ["degree", "strength"])
    )


def build_sentence_edges(reviews: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return edges (`a`, `b`) between words sharing a sentence in at least `min_count` reviews, weighted by count."""
    edges = count_pairs(
        _build_word_sets(_deduplicate_texts(reviews, by_sentence=True)), min_count
    )
    return edges.select("a", "b", col("together").alias("weight"))


def build_sentence_edges_with_sentiment(
    reviews: DataFrame, lexicon: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return sentence edges with their Dice coefficient and the mean lexicon score of their sentences (`tone`)."""
    texts = checkpoint(_deduplicate_texts(reviews, by_sentence=True))
    scores = (
        texts.select("group_id", posexplode("parts").alias("index", "sentence"))
        .withColumn("word", explode_outer("sentence"))
        .transform(with_lexicon, lexicon, "left")
        .groupBy("group_id", "index")
        .agg(F.sum(coalesce("weight", lit(0))).alias("score"))
        .groupBy("group_id")
        .agg(
            sort_array(collect_list(struct("index", "score")))["score"].alias("scores")
        )
    )
    word_sets = _build_word_sets(
        texts.join(scores, "group_id", "left"), score=lambda index: get("scores", index)
    )
    dice = 2 * col("together") / (col("texts_a") + col("texts_b"))
    return _count_cooccurrences(word_sets, min_count).select(
        "word_a",
        "word_b",
        "together",
        dice.alias("dice"),
        col("mean_score").alias("tone"),
    )


def build_strong_sentence_edges(
    reviews: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return sentence edges between strongly associated words: those with a Dice coefficient of at least 0.2."""
    edges = _count_cooccurrences(
        _build_word_sets(_deduplicate_texts(reviews, by_sentence=True)), min_count
    )
    strong_edges = edges.filter(10 * col("together") >= col("texts_a") + col("texts_b"))
    return strong_edges.select("word_a", "word_b", "together").toDF("a", "b", "weight")


@query
def word_network_edges(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the word pairs that co-occur in a review, with their count and pointwise mutual information."""
    return write_table(
        build_review_edges(read_table(spark, data_dir, "reviews"), min_count),
        "word_edges",
        output_dir,
    )


@query
def word_network_nodes(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each review word's frequency, degree, strength and strongest neighbour in the word network."""
    return write_table(
        build_review_nodes(read_table(spark, data_dir, "reviews"), min_count),
        "word_nodes",
        output_dir,
    )


@query
def sentence_word_edges(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the word pairs that co-occur in a sentence, with their Dice coefficient and mean sentiment."""
    return build_sentence_edges_with_sentiment(
        *read_tables(spark, data_dir, "reviews", "lexicon"), min_count
    )
