"""Sentiment scoring that handles suffixes, phrases, negation and intensifiers.

Korean attaches suffixes to the stem, so whole-word matching misses most occurrences of a lexicon entry. Here entries
are prefix-matched at the start of a word and may span several words. Each word position generates one join key per
distinct entry length. The keys are joined to the lexicon, and each text keeps its longest matches from left to right.
"""

import unicodedata
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_count,
    rtrim,
    shiftleft,
    sort_array,
    struct,
    substring,
    when,
)

from shelfspark.analysis.sentiment import (
    score_texts,
    stars_to_tag,
    score_to_tag,
    with_lexicon,
)
from shelfspark.functions.shop import rating
from shelfspark.functions.text import null_to_empty, sentences, words
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.queries import query
from shelfspark.sources.inputs import read_tables


class GrammarRules(NamedTuple):
    """Modifier rules: in the `scope` words before a match, `intensifiers` double its weight and `negators` negate it.
    A next word starting with one of `negating_starts` also negates it. Each applies at most once, within a sentence.
    """

    intensifiers: tuple[str, ...] = ("정말", "너무", "아주")
    negators: tuple[str, ...] = ("안", "못", "not")
    negating_starts: tuple[str, ...] = ("않",)
    scope: int = 2


KOREAN_GRAMMAR = GrammarRules()


def normalize_nfc(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, since some keyboards emit decomposed syllables. Null becomes ''."""

    @arrow_udf("string")
    def to_nfc(texts: pa.Array) -> pa.Array:
        return pa.array(
            [unicodedata.normalize("NFC", value) for value in texts.to_pylist()],
            pa.string(),
        )

    return to_nfc(make_valid_utf8(null_to_empty(text)))


def find_lexicon_matches(
    texts: DataFrame,
    lexicon: DataFrame,
    text_col: str,
    grammar: GrammarRules = KOREAN_GRAMMAR,
) -> DataFrame:
    """Replace `text_col` with one row per prefix-matched lexicon `word`, with its adjusted `value` and `is_negated`.

    A match spans word positions `start` to `end` (exclusive). Positions follow text order, with gaps between sentences.
    """
    other_cols = [name for name in texts.columns if name != text_col]
    entries = lexicon.filter(col("word") != "")
    lengths, max_spaces = entries.agg(
        collect_set(F.length("word")), F.max(regexp_count("word", lit(" ")))
    ).first()
    position = col("position")
    length = col("length")
    prefixes = (
        repartition_small_input(texts)
        .select(
            *other_cols,
            posexplode_outer(sentences(normalize_nfc(text_col))).alias(
                "sentence_no", "sentence"
            ),
        )
        .select(*other_cols, "sentence_no", words("sentence").alias("words"))
        .select("*", posexplode_outer("words").alias("position", "first_word"))
        .withColumn(
            "ahead",
            array_join(F.slice("words", position + 1, (max_spaces or 0) + 1), " "),
        )
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .filter(length <= F.length("ahead"))
        .withColumn("word", substring("ahead", 1, length))
    )

    def word_at(index: Column) -> Column:
        return null_to_empty(get("words", index))

    def preceded_by(cues: tuple[str, ...]) -> list[Column]:
        return [
            word_at(position - offset).isin(*cues)
            for offset in range(1, grammar.scope + 1)
        ]

    end_position = position + regexp_count(rtrim("word"), lit(" ")) + 1
    negations = [
        *preceded_by(grammar.negators),
        *map(word_at(end_position).startswith, grammar.negating_starts),
    ]
    is_negated, is_intensified = (
        array_contains(array(lit(False), *flags), True)
        for flags in (negations, preceded_by(grammar.intensifiers))
    )
    sentence_offset = shiftleft(col("sentence_no").cast("bigint"), 32)
    candidates = prefixes.select(
        *other_cols,
        "word",
        (sentence_offset + position).alias("start"),
        (sentence_offset + end_position).alias("end"),
        is_negated.alias("is_negated"),
        when(is_intensified, 2).otherwise(1).cast("bigint").alias("stress"),
    )
    value = coalesce("weight", lit(0)) * when(
        col("is_negated"), -col("stress")
    ).otherwise(col("stress"))
    matches = with_lexicon(candidates, entries.select("word", "weight"))
    return matches.select(
        *other_cols, "word", "start", "end", "is_negated", value.alias("value")
    )


def _append_if_non_overlapping(so_far: Column, hit: Column) -> Column:
    updated = struct(
        hit["end"].alias("end"),
        (so_far["matches"] + 1).alias("matches"),
        (so_far["negated"] + hit["is_negated"].cast("int")).alias("negated"),
        (so_far["score"] + hit["value"]).alias("score"),
    )
    return when(hit["start"] >= so_far["end"], updated).otherwise(so_far)


def score_opinions(
    texts: DataFrame,
    lexicon: DataFrame,
    text_col: str = "review_text",
    grammar: GrammarRules = KOREAN_GRAMMAR,
) -> DataFrame:
    """Replace `text_col` with `matches` and `negated` counts, a `score`, a `tag` and the whole-word `plain_tag`.

    The remaining columns must form a unique, non-null key. Only the matches are shuffled, as one row per text.
    """
    key_cols = [name for name in texts.columns if name != text_col]
    metric_cols = ["matches", "negated", "score"]
    sorted_matches = sort_array(
        collect_list(struct("start", -F.length("word"), "end", "is_negated", "value"))
    )
    initial_state = struct(
        *[lit(0).cast("bigint").alias(name) for name in ("end", *metric_cols)]
    )
    totals = aggregate(sorted_matches, initial_state, _append_if_non_overlapping).alias(
        "scanned"
    )
    match_stats = (
        find_lexicon_matches(texts, lexicon, text_col, grammar)
        .groupBy(*key_cols)
        .agg(totals)
        .select(*key_cols, "scanned.*")
    )
    baseline_tags = score_texts(texts, lexicon, text_col).select(
        *key_cols, col("tag").alias("plain_tag")
    )
    scored = baseline_tags.join(match_stats, key_cols, "left").fillna(0, metric_cols)
    return scored.select(
        *key_cols, *metric_cols, score_to_tag(col("score")).alias("tag"), "plain_tag"
    )


def compute_tagger_agreement(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each tagger's agreement with star ratings for rated reviews, grouped by match type (`found`)."""
    rated = reviews.filter(rating().isNotNull()).select(
        "review_id", stars_to_tag(rating()).alias("by_stars"), "review_text"
    )
    match_type = (
        when(col("negated") > 0, "negation")
        .when(col("matches") > 0, "matches")
        .otherwise("nothing")
    )
    return (
        score_opinions(rated, lexicon)
        .withColumn("found", explode(array(match_type, lit("all"))))
        .groupBy("found")
        .agg(
            count("*").alias("reviews"),
            count_if(col("tag") != col("plain_tag")).alias("retagged"),
            avg((col("tag") == col("by_stars")).cast("int")).alias("phrase_agreement"),
            avg((col("plain_tag") == col("by_stars")).cast("int")).alias(
                "plain_agreement"
            ),
        )
    )


@query
def opinion_phrase_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review's opinion words and phrases with negation and intensifiers, alongside its whole-word tag."""
    reviews, lexicon = read_tables(spark, data_dir, "reviews", "lexicon")
    return score_opinions(reviews.select("review_id", "review_text"), lexicon)


@query
def opinion_star_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often phrase and whole-word tags agree with star ratings, overall and by match type."""
    return compute_tagger_agreement(*read_tables(spark, data_dir, "reviews", "lexicon"))
