"""Streaming jobs that archive the products in listing responses and monitor crawl health."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shelfspark.concurrency import run_concurrently
from shelfspark.crawl.work_list import with_category
from shelfspark.extract.listings import (
    CRAWL_KEY,
    ID_ONLY_ENTRY_TYPE,
    checkpoint_results,
    with_results,
    with_verdicts,
)
from shelfspark.functions.dates import hour_start
from shelfspark.plans.listing_archive import ARCHIVE_SCHEMA, WEEK_FOLDERS, archive_rows
from shelfspark.plans.listing_load import bad_responses
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.partitioned import PartitionedTable
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming.feeds import StreamJob
from shelfspark.streaming.memory import (
    add_to_totals,
    deduplicate_across_batches,
    build_period_expr,
    save,
)


def response_archive_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the archive of entries from valid responses. Each batch writes its own partition within a week."""
    return PartitionedTable(
        warehouse.spark,
        f"{warehouse.root}/arrived_listings",
        f"{ARCHIVE_SCHEMA}, category string, batch string",
        ["product_set", "category", *WEEK_FOLDERS, "batch"],
    )


def archive_responses(responses: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Archive a batch's valid responses and quarantine the rest, skipping any that were already processed."""
    schema = "resp_id bigint, ctg_id bigint, product_set string, crawl_date date"
    state_table = warehouse.side_table(
        "archived_responses", schema, period=build_period_expr("crawl_date")
    )
    results_df = checkpoint_results(responses)
    new_keys_df = deduplicate_across_batches(
        results_df.select("resp_id", *CRAWL_KEY), state_table, "resp_id", label
    )
    # Select responses using only their narrow key columns, then join the payloads back in.
    categories_df = with_category(
        new_keys_df, warehouse.table("work_list").read()
    ).select("resp_id", "category")
    selected_df = (
        results_df.groupBy("resp_id")
        .agg(F.min("row_no").alias("row_no"))
        .join(categories_df, "resp_id")
    )
    new_df = results_df.join(checkpoint(selected_df.drop("resp_id")), "row_no")
    entries_df = archive_rows(new_df.filter("is_good")).withColumn("batch", lit(label))
    run_concurrently(
        warehouse.spark,
        partial(response_archive_table(warehouse).replace_folders, entries_df),
        partial(
            save,
            bad_responses(warehouse),
            with_verdicts(new_df.filter(~col("is_good"))),
            label,
        ),
    )


def hourly_health_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of response outcomes per hour and product set, with an alert if under half were valid."""
    schema = (
        "hour_start timestamp_ntz, product_set string, responses bigint, good bigint, failed bigint, "
        "blocked bigint, is_alert boolean"
    )
    return warehouse.side_table(
        "fetch_health",
        schema,
        ["hour_start", "product_set"],
        build_period_expr("hour_start"),
    )


def count_responses(responses: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Add a batch's response counts to `hourly_health_table`, skipping responses that were already counted."""
    outcomes = {
        "good": col("is_good"),
        "failed": col("status").isNull(),
        "blocked": col("is_blocked"),
    }
    flags_df = with_verdicts(with_results(responses, ID_ONLY_ENTRY_TYPE)).select(
        "resp_id",
        "crawl_date",
        hour_start("started_at").alias("hour_start"),
        "product_set",
        *[outcome.alias(name) for name, outcome in outcomes.items()],
    )
    state_table = warehouse.side_table(
        "counted_responses",
        flags_df.schema.toDDL(),
        period=build_period_expr("crawl_date"),
    )
    totals = hourly_health_table(warehouse)
    counts_df = (
        deduplicate_across_batches(flags_df, state_table, "resp_id", label)
        .groupBy(*totals.key)
        .agg(
            count("*").alias("responses"),
            *[count_if(name).alias(name) for name in outcomes],
        )
    )
    add_to_totals(totals, counts_df, label, is_alert=col("good") * 2 < col("responses"))


LISTING_ARCHIVE = StreamJob(
    "listing_archive", archive_responses, ["listing_responses"], stored=["work_list"]
)
FETCH_HEALTH = StreamJob("fetch_health", count_responses, ["listing_responses"])


@query
def stream_listing_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream listing responses into weekly partitions exactly once, and return the archived entries."""
    warehouse = LISTING_ARCHIVE.replay(spark, data_dir, output_dir)
    columns = [
        "resp_id",
        "position",
        "product_set",
        "category",
        *WEEK_FOLDERS,
        "item_id",
        "title",
        "low_price",
    ]
    return response_archive_table(warehouse).read().select(*columns)


@query
def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream listing responses and return hourly counts of valid, failed and blocked responses per product set."""
    return hourly_health_table(FETCH_HEALTH.replay(spark, data_dir, output_dir)).read()
