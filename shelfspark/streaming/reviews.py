"""Streaming jobs that insert deduplicated reviews and maintain weekly sentiment counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    current_timestamp,
    lit,
    sha2,
    unhex,
    when,
)

from shelfspark.analysis.sentiment import score_texts, tag_count_columns
from shelfspark.concurrency import run_concurrently
from shelfspark.extract.review_pages import review_items
from shelfspark.functions.dates import week_start
from shelfspark.functions.shop import has_known_date, review_dedup_key
from shelfspark.operators.joins import lookup
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.plans.review_load import review_rejects
from shelfspark.plans.stored_keys import (
    lookup_brands,
    id_index,
    name_index,
    review_index,
)
from shelfspark.plans.waiting_reviews import load_or_defer_reviews
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, rebind_to_session
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import IMPORT_LABEL, Warehouse
from shelfspark.streaming.feeds import StreamJob
from shelfspark.streaming.memory import (
    add_to_totals,
    deduplicate_across_batches,
    build_period_expr,
    save_rejects,
    tidy,
)

# Most duplicates come from overlapping pages and retries within one crawl. A longer delay requires more state.
DEDUP_WATERMARK_DELAY = "6 hours"

# Reviews are crawled long after they are written, so their state uses coarser partitions than page capture state.
_DAYS_PER_PERIOD = 28


def unrepeated_items(
    pages: DataFrame, horizon: str = DEDUP_WATERMARK_DELAY
) -> DataFrame:
    """Extract `review_items` from a page stream, dropping duplicates that arrive within `horizon` of the first.

    Spark's state store holds a hash of each recent review. The watermark uses the batch's processing time, so old
    pages are never dropped as late data. Invalid items are all passed through to be quarantined downstream.
    """
    content_key = concat(review_dedup_key(), col("name").cast("binary"))
    position_key = concat_ws(" ", "page_id", "item_no").cast("binary")
    dedup_hash = unhex(
        sha2(when(col("reason").isNull(), content_key).otherwise(position_key), 256)
    )
    return (
        review_items(pages)
        .withColumn("prd_id", lit(0))
        .withColumns({"sighting": dedup_hash, "arrived_at": current_timestamp()})
        .withWatermark("arrived_at", horizon)
        .dropDuplicatesWithinWatermark(["sighting"])
        .drop("prd_id", "sighting")
    )


def insert_reviews(items: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Insert a batch's new reviews. The review index catches duplicates whose keys were evicted from the state store.

    Reviews of unknown products are quarantined and also deferred for retry, as their duplicates are dropped upstream.
    """
    items = checkpoint(items)
    if not items.isEmpty():
        # Stateful streams disable adaptive query execution, so use the warehouse's session, where it is enabled.
        items = rebind_to_session(items, warehouse.spark)
        run_concurrently(
            warehouse.spark, name_index(warehouse).build, review_index(warehouse).build
        )
        save_rejects(
            warehouse,
            "reviews",
            review_rejects(load_or_defer_reviews(items, warehouse, label)),
            label,
        )
        tidy(warehouse.table("reviews"))


def weekly_sentiment(warehouse: Warehouse) -> VersionedTable:
    """Return the table of sentiment tag counts and total scores per brand and review week."""
    schema = "brand_key string, week_start date, positive bigint, negative bigint, neutral bigint, score_sum bigint"
    period_expr = build_period_expr("week_start", _DAYS_PER_PERIOD)
    return warehouse.side_table(
        "weekly_sentiment", schema, ["brand_key", "week_start"], period_expr
    )


def count_sentiment(reviews: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Aggregate a batch's dated reviews into `weekly_sentiment`, skipping any that were already counted.

    The brand lookup reads only the index buckets for the batch's products.
    """
    dated_df = repartition_small_input(reviews.filter(has_known_date())).select(
        "review_id",
        "prd_id",
        review_dedup_key().alias("identity"),
        week_start("review_date").alias("week_start"),
        "review_text",
    )
    id_index(warehouse).build()
    with_brand_df = lookup(
        dated_df, checkpoint(lookup_brands(warehouse, reviews)), ["prd_id"]
    )
    scored_df = score_texts(with_brand_df, warehouse.table("lexicon").read())
    totals = weekly_sentiment(warehouse)
    schema = (
        "identity binary, brand_key string, week_start date, score bigint, tag string"
    )
    state_table = warehouse.side_table("counted_reviews", schema, period=totals.period)
    scored_df = scored_df.select("identity", "brand_key", "week_start", "score", "tag")
    new_df = deduplicate_across_batches(scored_df, state_table, "identity", label)
    add_to_totals(
        totals,
        new_df.groupBy(*totals.key).agg(
            *tag_count_columns(), F.sum("score").alias("score_sum")
        ),
        label,
    )


REVIEW_INSERT = StreamJob(
    "review_insert",
    insert_reviews,
    ["shop_pages"],
    ["products", "reviews"],
    unrepeated_items,
)
WEEKLY_SENTIMENT = StreamJob(
    "weekly_sentiment", count_sentiment, ["reviews"], stored=["products", "lexicon"]
)


@query
def stream_review_insert_ignore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream crawled pages into a copy of the review table, and return the appended reviews."""
    reviews = REVIEW_INSERT.replay(spark, data_dir, output_dir).table("reviews")
    # New IDs are positive and greater than all existing IDs, so the scan can skip the imported files.
    max_existing_id = reviews.written(IMPORT_LABEL).agg(F.max("review_id")).first()[0]
    appended_df = reviews.read().filter(col("review_id") > (max_existing_id or 0))
    key_cols = ["prd_id", "user_id", "review_date", "review_title", "review_text"]
    return appended_df.select(
        *key_cols, "crawling_date", "review_option", "review_rate", "has_image"
    )


@query
def stream_weekly_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream reviews into weekly sentiment counts per brand, counting each exactly once, however late it arrives."""
    return weekly_sentiment(WEEKLY_SENTIMENT.replay(spark, data_dir, output_dir)).read()
