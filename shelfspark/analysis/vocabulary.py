"""Review vocabulary analysis: frequent words, week-over-week trends and distinctive words per brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    ln,
    try_divide,
)

from shelfspark.analysis.catalog import get_product_brands
from shelfspark.functions.dates import previous_week_value, week_start
from shelfspark.functions.shop import has_known_date
from shelfspark.functions.text import distinct_words, words
from shelfspark.operators.joins import lookup
from shelfspark.operators.ranking import top_per_group
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, checkpoint_with_metrics
from shelfspark.sources.inputs import read_table, read_tables


def count_reviews_per_word(reviews: DataFrame, *keys: str) -> DataFrame:
    """Count the reviews containing each word, grouped by `keys`."""
    tokens = repartition_small_input(reviews.select(*keys, "review_text")).withColumn(
        "word", explode(distinct_words("review_text"))
    )
    return tokens.groupBy(*keys, "word").agg(count("*").alias("reviews"))


def find_frequent_words(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the words that make up at least `min_share` of all word occurrences.

    Counts are exact. Partial aggregation before the shuffle is as cheap as maintaining a sketch and
    avoids merging every sketch in a single task.
    """
    tokens = repartition_small_input(reviews.select("review_text")).select(
        explode(words("review_text")).alias("word")
    )
    counts, (total,) = checkpoint_with_metrics(
        tokens.groupBy("word").count(), coalesce(F.sum("count"), lit(0))
    )
    frequent = counts.filter(try_divide("count", lit(total)) >= min_share)
    return frequent.toDF("word", "occurrences").withColumn(
        "total_words", lit(total).cast("bigint")
    )


def find_trending_words(
    reviews: DataFrame, places: int = 20, min_reviews: int = 5
) -> DataFrame:
    """Return each week's top words by `growth`: review count / (previous week's review count + 1)."""
    dated_reviews = reviews.filter(has_known_date()).withColumn(
        "week_start", week_start("review_date")
    )
    trending = (
        count_reviews_per_word(dated_reviews, "week_start")
        .withColumn(
            "reviews_before", coalesce(previous_week_value("reviews", "word"), lit(0))
        )
        .withColumn("growth", col("reviews") / (col("reviews_before") + 1))
        .filter((col("reviews") >= min_reviews) & (col("growth") > 1))
    )
    return top_per_group(
        trending, ["week_start"], [desc("growth"), desc("reviews"), "word"], places
    ).select("week_start", "place", "word", "reviews", "reviews_before", "growth")


def find_distinctive_words(
    reviews: DataFrame, products: DataFrame, places: int = 10, min_reviews: int = 2
) -> DataFrame:
    """Return each brand's top words by TF-IDF `weight`, treating all of a brand's reviews as one document."""
    brand_reviews = lookup(
        repartition_small_input(reviews.select("prd_id", "review_text")),
        get_product_brands(products),
        ["prd_id"],
    )
    counts = checkpoint(count_reviews_per_word(brand_reviews, "brand_key"))
    total_brands = counts.agg(count_distinct("brand_key")).scalar()
    idf = (
        counts.groupBy("word")
        .agg(count("*").alias("brands"))
        .withColumn("rarity", ln(total_brands / col("brands")))
        .filter(col("rarity") > 0)
    )
    tf_idf = lookup(counts.filter(col("reviews") >= min_reviews), idf, ["word"])
    tf_idf = tf_idf.withColumn("weight", col("reviews") * col("rarity"))
    return top_per_group(
        tf_idf, ["brand_key"], [F.round("weight", 6).desc(), "word"], places
    ).select("brand_key", "place", "word", "reviews", "brands", "weight")


@query
def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the most frequent review words, as a quick way to choose a vocabulary for the word network."""
    return find_frequent_words(read_table(spark, data_dir, "reviews"), min_share)


@query
def rising_words(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return each week's top trending review words (20 by default)."""
    return find_trending_words(read_table(spark, data_dir, "reviews"), places)


@query
def brand_keywords(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each brand's most distinctive review words by TF-IDF (10 by default)."""
    return find_distinctive_words(
        *read_tables(spark, data_dir, "reviews", "products"), places
    )
