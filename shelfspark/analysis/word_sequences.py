"""Sequential pattern mining on reviews: frequent word sequences within a sentence, allowing gaps."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size, transform

from shelfspark.functions.text import sentences, words
from shelfspark.operators.sequences import mine_frequent_sequences
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table


def mine_frequent_phrases(
    texts: DataFrame,
    text_col: str,
    min_texts: int = 5,
    one_in: int = 2000,
    max_words: int | None = None,
) -> DataFrame:
    """Return multi-word phrases found in at least `min_texts` texts and at least 1/`one_in` of the texts with words.

    `confidence` is the phrase's support divided by the support of its prefix (all but the last word).
    """
    texts_with_words = repartition_small_input(texts.select(text_col)).filter(
        col(text_col).rlike(r"\p{L}")
    )
    min_support = max(min_texts, math.ceil(texts_with_words.count() / one_in))
    tokenized = texts_with_words.select(
        transform(sentences(text_col), lambda sentence: words(sentence)).alias("parts")
    )
    return mine_frequent_sequences(tokenized, min_support, max_words).select(
        array_join("items", " ").alias("phrase"),
        size("items").alias("words"),
        col("support").alias("texts"),
        (col("support") / col("prefix_support")).alias("confidence"),
    )


@query
def review_word_sequences(
    spark: SparkSession,
    data_dir: str,
    min_texts: int = 5,
    one_in: int = 2000,
    max_words: int | None = None,
) -> DataFrame:
    """Mine frequent word sequences of any length within review sentences, allowing gaps between words."""
    return mine_frequent_phrases(
        read_table(spark, data_dir, "reviews"),
        "review_text",
        min_texts,
        one_in,
        max_words,
    )
