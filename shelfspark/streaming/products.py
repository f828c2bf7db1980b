"""Streaming upserts of crawled pages into the product table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shelfspark.analysis.catalog import product_ids
from shelfspark.concurrency import run_concurrently
from shelfspark.extract.pages import CAPTURE_ORDER_COLUMNS
from shelfspark.extract.product_pages import RECORD_COLUMNS, parse_product_pages
from shelfspark.operators.merge import last_per_key
from shelfspark.plans.product_load import (
    latest_records,
    log_updates,
    product_updates,
    unreadable_pages,
)
from shelfspark.plans.stored_keys import name_index, resolve_name_aliases
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.indexes import Index
from shelfspark.sources.warehouse import IMPORT_LABEL, Warehouse
from shelfspark.streaming.feeds import StreamJob
from shelfspark.streaming.memory import save, save_rejects, tidy


def applied_pages_index(warehouse: Warehouse) -> Index:
    """Return the index that maps each product name to the page capture its current record came from."""

    def get_latest_captures(updates_df: DataFrame) -> DataFrame:
        return last_per_key(
            updates_df.select("name", *CAPTURE_ORDER_COLUMNS),
            ["name"],
            CAPTURE_ORDER_COLUMNS,
        )

    schema = "name string, fetched_at timestamp_ntz, page_id bigint"
    return Index(
        product_updates(warehouse), schema, ["name"], get_latest_captures, ["name"]
    )


def _merge_records(product_pages: DataFrame, warehouse: Warehouse, label: str) -> None:
    sort_key = struct(*CAPTURE_ORDER_COLUMNS)
    applied_df, ids_df = run_concurrently(
        warehouse.spark,
        lambda: applied_pages_index(warehouse)
        .build()
        .covering(product_pages)
        .select("name", sort_key.alias("applied")),
        lambda: product_ids(name_index(warehouse).build().covering(product_pages)),
    )
    updates_df = (
        latest_records(product_pages)
        .join(applied_df, "name", "left")
        .filter(col("applied").isNull() | (sort_key > col("applied")))
    )
    save(
        warehouse.table("products"),
        log_updates(updates_df, ids_df, warehouse, label),
        label,
    )


def upsert_products(pages: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Upsert a batch of pages into the product table, reading only the index buckets for its product names.

    A late-arriving page is ignored if a newer page with the same product name has already been applied.
    """
    product_pages = resolve_name_aliases(
        checkpoint(parse_product_pages(pages).drop("options", "charts")), warehouse
    )
    run_concurrently(
        warehouse.spark,
        partial(_merge_records, product_pages, warehouse, label),
        partial(
            save_rejects, warehouse, "products", unreadable_pages(product_pages), label
        ),
    )
    tidy(product_updates(warehouse))


PRODUCT_UPSERT = StreamJob(
    "product_upsert", upsert_products, ["shop_pages"], stored=["products"]
)


@query
def stream_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream crawled pages into a copy of the product table, and return it with each row's original ID, if any."""
    products = PRODUCT_UPSERT.replay(spark, data_dir, output_dir).table("products")
    # New IDs are greater than all existing IDs.
    is_existing = (
        col("prd_id") <= products.written(IMPORT_LABEL).agg(F.max("prd_id")).scalar()
    )
    return products.read().select(
        "prd_id", when(is_existing, col("prd_id")).alias("stored_id"), *RECORD_COLUMNS
    )
