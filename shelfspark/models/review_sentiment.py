"""Sentiment models trained on star ratings: a classifier for new reviews, and per-word sentiment weights."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, ln, when

from shelfspark.functions.shop import rating
from shelfspark.functions.text import distinct_words
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.queries import query
from shelfspark.scratch import scratch_folder, write_table
from shelfspark.sources.inputs import read_table, read_tables

TRAINING_CUTOFF_DATE = datetime.date(2024, 11, 25)


def star_label() -> Column:
    """Return 'positive' for 4 stars or more, 'negative' for 2 or fewer, and null otherwise."""
    return when(rating() >= 4, "positive").when(rating() <= 2, "negative")


def _label_counts() -> list[Column]:
    return [
        count_if(star_label() == label).alias(label)
        for label in ("positive", "negative")
    ]


def train_sentiment_model(
    reviews: DataFrame, model_path: str, num_features: int = 1 << 18
) -> None:
    """Fit and save a naive Bayes model on hashed word-presence features. Its size is fixed by `num_features`.

    Most reviews are positive, so class weights are balanced to give the negative class comparable recall. Each
    class also gets one empty example, so that it stays in the model even if it has no reviews.
    """
    spark = reviews.sparkSession
    num_positive, num_negative = (
        count + 1 for count in reviews.agg(*_label_counts()).first()
    )
    labelled = repartition_small_input(
        reviews.filter(star_label().isNotNull()).select("review_rate", "review_text")
    )
    examples = labelled.select(
        (star_label() == "positive").cast("double"), distinct_words("review_text")
    )
    examples = examples.union(
        spark.range(2, numPartitions=1).select("id", array())
    ).toDF("is_positive", "words")
    class_weight = min(num_positive, num_negative) / when(
        col("is_positive") == 1, num_positive
    ).otherwise(num_negative)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(labelCol="is_positive", weightCol="weight", smoothing=3.0),
    ]
    Pipeline(stages=stages).fit(examples.withColumn("weight", class_weight)).save(
        model_path
    )


def predict_sentiment(reviews: DataFrame, model_path: str) -> DataFrame:
    """Score reviews with the saved model, returning `p_positive`, the predicted `tag` and the star-based `label`."""
    texts = repartition_small_input(
        reviews.select("review_id", star_label().alias("label"), "review_text")
    )
    predictions = PipelineModel.load(model_path).transform(
        texts.withColumn("words", distinct_words("review_text"))
    )
    # Round so that a text without evidence scores exactly 0.5, regardless of the summation order in training.
    probabilities = predictions.select(
        "review_id",
        "label",
        F.round(vector_to_array("probability")[1], 9).alias("p_positive"),
    )
    return probabilities.withColumn(
        "tag", when(col("p_positive") >= 0.5, "positive").otherwise("negative")
    )


def word_log_odds(
    reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 10
) -> DataFrame:
    """Return each word's positive and negative review counts and its smoothed log odds ratio."""

    def log_odds(label: str) -> Column:
        return ln((col(label) + 1) / (totals[label] - col(label) + 1))

    totals = reviews.agg(*_label_counts()).first()
    return (
        repartition_small_input(
            reviews.filter(star_label().isNotNull()).select(
                "review_rate", "review_text"
            )
        )
        .withColumn("word", explode(distinct_words("review_text")))
        .groupBy("word")
        .agg(*_label_counts())
        .filter(col("positive") + col("negative") >= min_reviews)
        .withColumn("log_odds", log_odds("positive") - log_odds("negative"))
        .join(lexicon.select("word", lit(True).alias("in_lexicon")), "word", "left")
        .fillna({"in_lexicon": False})
    )


@query
def learned_review_sentiment(
    spark: SparkSession,
    data_dir: str,
    trained_before: datetime.date | str = TRAINING_CUTOFF_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a sentiment classifier on the star ratings of older reviews, then score the newer reviews with it."""
    reviews = read_table(spark, data_dir, "reviews")
    model_path = (
        f"{output_dir}/sentiment_model"
        if output_dir
        else scratch_folder(spark, "sentiment_model")
    )
    is_training = col("crawling_date") < lit(trained_before).cast("date")
    train_sentiment_model(reviews.filter(is_training), model_path)
    return predict_sentiment(reviews.filter(~is_training), model_path)


@query
def learned_lexicon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write word weights learned from star ratings, to find opinion words missing from the lexicon."""
    return write_table(
        word_log_odds(*read_tables(spark, data_dir, "reviews", "lexicon")),
        "learned_words",
        output_dir,
    )
