"""Review table maintenance: deduplication, incremental sentiment analysis and pseudonymised export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    lit,
    sha2,
    when,
)

from shelfspark.analysis.sentiment import score_texts
from shelfspark.functions.dates import week_start
from shelfspark.functions.shop import review_date_or_default, review_dedup_key
from shelfspark.functions.text import is_blank
from shelfspark.operators.joins import sparse_join, build_key_filter
from shelfspark.operators.merge import first_per_key, filter_new_rows
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, write_table
from shelfspark.sources.inputs import read_table, read_tables
from shelfspark.sources.warehouse import Warehouse, new_run_id

_INSERTION_ORDER = ["crawling_date", "review_id"]
_ANALYSED_SCHEMA = "identity binary, review_id bigint, prd_id bigint, review_date date, score bigint, tag string"


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return the earliest stored row for each review, with its number of `copies` and its last crawl date."""
    return first_per_key(
        reviews.select(
            review_dedup_key().alias("identity"), "review_id", "prd_id", "crawling_date"
        ),
        ["identity"],
        _INSERTION_ORDER,
        count("*").alias("copies"),
        F.max("crawling_date").alias("last_crawled"),
    ).drop("identity")


def compact_reviews(warehouse: Warehouse) -> DataFrame:
    """Write a deduplicated version of the reviews table and return the result of `deduplicate_reviews`."""
    reviews_table = warehouse.table("reviews")
    reviews = reviews_table.read()
    deduplicated = checkpoint(deduplicate_reviews(reviews))
    duplicate_ids = checkpoint(
        reviews.select("review_id").join(deduplicated, "review_id", "left_anti")
    )
    reviews_table.replace(
        sparse_join(reviews, duplicate_ids, ["review_id"], "left_anti")
    )
    return deduplicated


def get_unanalysed_reviews(reviews: DataFrame, analysed: DataFrame) -> DataFrame:
    """Return the deduplicated reviews first seen in the latest crawl week whose `identity` is not in `analysed`."""
    latest_week = reviews.agg(week_start(F.max("crawling_date"))).first()[0]
    is_latest = col("crawling_date") >= lit(latest_week)
    dated_reviews, analysed = (
        df.withColumn("review_date", review_date_or_default())
        for df in (reviews, analysed)
    )
    dedup_key = review_dedup_key().alias("identity")
    columns = ["prd_id", "review_date", "review_text", *_INSERTION_ORDER]
    # Duplicates must share a product and date, so filter on those first to avoid hashing and shuffling other rows.
    key_filter = build_key_filter(
        dated_reviews.filter(is_latest), ["prd_id", "review_date"]
    )
    existing_keys = (
        key_filter(dated_reviews.filter(~is_latest))
        .select(dedup_key)
        .union(key_filter(analysed).select("identity"))
    )
    candidates = first_per_key(
        dated_reviews.filter(is_latest).select(dedup_key, *columns),
        ["identity"],
        _INSERTION_ORDER,
    )
    return filter_new_rows(candidates, existing_keys, ["identity"])


def analyse_new_reviews(
    reviews: DataFrame, lexicon: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Tag unanalysed reviews with their sentiment, and count them by tag and by the week they were written.

    The output table also tracks which reviews have been analysed. A single write updates both results and progress,
    so a later run can never find a review that is tagged but not marked as analysed.
    """
    analysed = warehouse.side_table("analysed_reviews", _ANALYSED_SCHEMA)
    analysed.append(
        score_texts(get_unanalysed_reviews(reviews, analysed.read()), lexicon), run_id
    )
    return (
        analysed.written(run_id)
        .groupBy(week_start(review_date_or_default()).alias("week_start"), "tag")
        .agg(
            count("*").alias("reviews"),
            count_distinct("prd_id").alias("products"),
            avg("score").alias("avg_score"),
        )
    )


def pseudonymise_reviews(reviews: DataFrame, salt: str) -> DataFrame:
    """Replace the user id with a salted hash, `user_key`. Anonymous reviews get null so they cannot be linked."""
    user_key = when(~is_blank("user_id"), sha2(concat(lit(f"{salt}:"), "user_id"), 256))
    with_user_key = reviews.withColumn("user_key", user_key)
    return with_user_key.select(
        "review_id", "prd_id", "user_key", "review_date", "review_rate", "review_text"
    )


@query
def review_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate reviews across crawls, keeping the earliest stored copy, and return the retained rows."""
    return compact_reviews(
        Warehouse.imported(spark, data_dir, "reviews", root=output_dir)
    )


@query
def new_review_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Tag the reviews first seen in the latest crawl week, and count them by the week they were written."""
    run_id = run_id or new_run_id()
    reviews, lexicon = read_tables(spark, data_dir, "reviews", "lexicon")
    return analyse_new_reviews(reviews, lexicon, Warehouse(spark, output_dir), run_id)


@query
def review_pseudonym_export(
    spark: SparkSession,
    data_dir: str,
    salt: str = "demo",
    output_dir: str | None = None,
) -> DataFrame:
    """Export reviews for analysts with pseudonymised user ids. Pass a secret `salt` in production."""
    return write_table(
        pseudonymise_reviews(read_table(spark, data_dir, "reviews"), salt),
        "review_export",
        output_dir,
    )
