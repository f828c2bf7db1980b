"""Sentiment scoring with the analysts' lexicon: a text's score is the sum of its word weights."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    floor,
    lit,
    posexplode,
    when,
)

from shelfspark.functions.shop import rating
from shelfspark.functions.text import or_unknown, sentences, words
from shelfspark.operators.joins import lookup
from shelfspark.operators.sizing import estimate_size_bytes, repartition_small_input
from shelfspark.queries import query
from shelfspark.scratch import write_table
from shelfspark.sources.inputs import read_tables

_MAX_LEXICON_BYTES = 1 << 20


def with_lexicon(
    occurrences: DataFrame, lexicon: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `occurrences` to the lexicon on `word`.

    A manually curated lexicon does not grow with the data, so a small one is broadcast even when automatic
    broadcast joins are disabled. A lexicon over `_MAX_LEXICON_BYTES` is joined like any other table.
    """
    if estimate_size_bytes(lexicon) <= _MAX_LEXICON_BYTES:
        return occurrences.join(broadcast(lexicon), "word", how)
    return lookup(occurrences, lexicon, ["word"], how)


def score_to_tag(score: Column) -> Column:
    """Return 'positive' for a score above 0, 'negative' for one below 0, and 'neutral' otherwise."""
    return when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def stars_to_tag(stars: Column | str) -> Column:
    """Map a star rating, rounded down, to a sentiment tag; three stars is neutral."""
    return score_to_tag(floor(stars) - 3)


def score_texts(
    texts: DataFrame, lexicon: DataFrame, text_col: str = "review_text"
) -> DataFrame:
    """Replace `text_col` with its `score`, positive and negative word counts, and `tag`.

    The remaining columns must form a unique key. A text's words stay in one task and are aggregated map-side, so
    only one small row per text is shuffled.
    """
    key_cols = [name for name in texts.columns if name != text_col]
    occurrences = repartition_small_input(texts).select(
        *key_cols, explode_outer(words(text_col)).alias("word")
    )
    weight = coalesce("weight", lit(0))
    return (
        with_lexicon(occurrences, lexicon, "left")
        .groupBy(*key_cols)
        .agg(
            F.sum(weight).alias("score"),
            count_if(weight > 0).alias("positive_hits"),
            count_if(weight < 0).alias("negative_hits"),
        )
        .withColumn("tag", score_to_tag(col("score")))
    )


def tag_count_columns() -> list[Column]:
    """Return aggregate expressions that count `score_texts` rows for each tag."""
    return [
        count_if(col("tag") == tag).alias(tag)
        for tag in ("positive", "negative", "neutral")
    ]


def tag_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each review's sentiment score and tag."""
    return score_texts(reviews.select("review_id", "prd_id", "review_text"), lexicon)


def score_aspects(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Aggregate sentence scores by product and mentioned aspect."""
    sentence_key = ["prd_id", "review_id", "sentence_no"]
    return (
        repartition_small_input(reviews.select("prd_id", "review_id", "review_text"))
        .select(
            "*", posexplode(sentences("review_text")).alias("sentence_no", "sentence")
        )
        .select(*sentence_key, explode(words("sentence")).alias("word"))
        .transform(with_lexicon, lexicon)
        .groupBy(*sentence_key)
        .agg(
            F.sum(coalesce("weight", lit(0))).alias("score"),
            collect_set("aspect").alias("aspects"),
        )
        .withColumn("aspect", explode("aspects"))
        .groupBy("prd_id", "aspect")
        .agg(
            count_distinct("review_id").alias("reviews"),
            count("*").alias("sentences"),
            count_if(col("score") > 0).alias("positive"),
            count_if(col("score") < 0).alias("negative"),
            avg("score").alias("avg_score"),
        )
    )


def compute_star_agreement(
    reviews: DataFrame, lexicon: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the tag distribution per top-level category and star rating; `agrees` flags the expected tag."""
    rated = reviews.withColumn("stars", floor(rating()).cast("int")).filter(
        rating().isNotNull()
    )
    return (
        score_texts(
            rated.select("review_id", "prd_id", "stars", "review_text"), lexicon
        )
        .groupBy("prd_id", "stars", "tag")
        .count()
        .join(products.select("prd_id", "ctg_1"), "prd_id", "left")
        .groupBy(or_unknown("ctg_1").alias("ctg_1"), "stars", "tag")
        .agg(F.sum("count").alias("reviews"))
        .withColumn(
            "share",
            col("reviews")
            / F.sum("reviews").over(Window.partitionBy("ctg_1", "stars")),
        )
        .withColumn("agrees", col("tag") == stars_to_tag("stars"))
    )


@query
def review_sentiment_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stored review's lexicon-based sentiment tag: positive, negative or neutral."""
    return write_table(
        tag_reviews(*read_tables(spark, data_dir, "reviews", "lexicon")),
        "review_tags",
        output_dir,
    )


@query
def aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review sentiment per product and lexicon aspect, such as delivery, price or quality."""
    return score_aspects(*read_tables(spark, data_dir, "reviews", "lexicon"))


@query
def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment tags with reviewers' star ratings for each top-level category."""
    return compute_star_agreement(
        *read_tables(spark, data_dir, "reviews", "lexicon", "products")
    )
