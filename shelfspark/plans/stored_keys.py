"""Indexes on the five stored tables, and the lookups that the loads run against them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from shelfspark.analysis.catalog import get_product_brands, product_ids
from shelfspark.concurrency import run_concurrently
from shelfspark.functions.shop import SERIES_KEY, review_dedup_key
from shelfspark.operators.joins import sparse_join, build_key_filter
from shelfspark.scratch import checkpoint
from shelfspark.sources.bucketed import BucketedTable
from shelfspark.sources.indexes import Index, KeyIndex
from shelfspark.sources.warehouse import Warehouse

# Deduplication keys for the append-only tables. Reviews use `review_dedup_key` instead.
LOAD_KEYS = {
    "product_options": ["prd_id", "option_name"],
    "price_history": ["prd_id", "price_date"],
    "sales_counters": [*SERIES_KEY, "crawling_date"],
}


def key_index(warehouse: Warehouse, table_name: str) -> KeyIndex:
    """Return the index on the `LOAD_KEYS` columns of `table_name`."""
    return KeyIndex(warehouse.table(table_name), LOAD_KEYS[table_name])


def review_index(warehouse: Warehouse) -> Index:
    """Return the index of review deduplication keys (`identity`), which avoids rereading stored review text."""

    def get_dedup_keys(reviews: DataFrame) -> DataFrame:
        return reviews.select(review_dedup_key().alias("identity")).distinct()

    return Index(
        warehouse.table("reviews"), "identity binary", ["identity"], get_dedup_keys
    )


def name_index(warehouse: Warehouse) -> Index:
    """Return the index of the lowest `prd_id` per `name` in each products write. Loads never rename a product."""
    return Index(
        warehouse.table("products"),
        "name string, prd_id bigint",
        ["name"],
        product_ids,
        ["name", "prd_id"],
    )


def _url_index(warehouse: Warehouse) -> Index:
    """Return the index mapping each URL to every product that has ever had it."""
    key = ["url", "prd_id"]
    return Index(
        warehouse.table("products"),
        "url string, prd_id bigint",
        ["url"],
        lambda df: df.select(*key),
        key,
    )


def id_index(warehouse: Warehouse) -> Index:
    """Return the index mapping each `prd_id` to its current `url` and `brand`."""

    def select_entries(products: DataFrame) -> DataFrame:
        return products.select("prd_id", "url", "brand")

    schema = "prd_id bigint, url string, brand string"
    return Index(
        warehouse.table("products"), schema, ["prd_id"], select_entries, ["prd_id"]
    )


def append_only_indexes(warehouse: Warehouse) -> list[Index]:
    """Return the indexes of the four append-only tables."""
    return [
        review_index(warehouse),
        *[key_index(warehouse, name) for name in LOAD_KEYS],
    ]


def build_indexes(warehouse: Warehouse) -> None:
    """Build or refresh the indexes on the stored tables. All subsequent loads use them."""
    indexes = [
        name_index(warehouse),
        _url_index(warehouse),
        id_index(warehouse),
        *append_only_indexes(warehouse),
    ]
    run_concurrently(warehouse.spark, *[index.build for index in indexes])


def lookup_product_ids(warehouse: Warehouse, names: DataFrame) -> DataFrame:
    """Return the `prd_id` for each stored `name` in `names`. The result may include other products."""
    return product_ids(name_index(warehouse).narrowed(names))


def respellings(warehouse: Warehouse) -> BucketedTable:
    """Return the alias table mapping each crawled spelling variant (`name`) to its `stored_name`.

    To revert an incorrect alias, append a row that maps the name to itself.
    """
    schema = "name string, stored_name string"
    return BucketedTable(
        warehouse.spark, f"{warehouse.root}/respellings", schema, ["name"], ["name"]
    )


def resolve_name_aliases(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each `name` that is an alias in `respellings` with its stored name.

    Expects a checkpointed `df`, and checkpoints the result if any aliases are found.
    """
    alias_table = respellings(warehouse)
    if not alias_table.exists():
        return df
    aliases = checkpoint(alias_table.covering(df.select("name").distinct()))
    if aliases.isEmpty():
        return df
    resolved = sparse_join(df, aliases, ["name"], "left").withColumn(
        "name", coalesce("stored_name", "name")
    )
    return checkpoint(resolved.select(*df.columns))


def lookup_brands(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Return `get_product_brands` for each `prd_id` in `df`. The result may include other products."""
    return get_product_brands(
        id_index(warehouse).covering(df.select("prd_id").distinct())
    )


def lookup_products_by_url(warehouse: Warehouse, links: DataFrame) -> DataFrame:
    """Return the `prd_id` and `product_url` of products whose current URL matches a link's `product_url`.

    The result may include other products.
    """
    by_url = _url_index(warehouse)
    by_id = id_index(warehouse)
    if by_url.entries.exists():
        urls = links.select(col("product_url").alias("url"))
        historical_matches = build_key_filter(urls, ["url"])(by_url.covering(urls))
        # Products whose URL has since changed are returned with their current URL, so they won't match the old link.
        products = by_id.covering(historical_matches)
    else:
        products = by_url.table.read()
    return products.select("prd_id", col("url").alias("product_url"))


def limit_to_owners(warehouse: Warehouse, links: DataFrame) -> DataFrame:
    """Checkpoint the result of `lookup_products_by_url`, limit the URL and id indexes to it, and return it."""
    linked_products = checkpoint(lookup_products_by_url(warehouse, links))
    _url_index(warehouse).limit_to(
        linked_products.withColumnRenamed("product_url", "url")
    )
    id_index(warehouse).limit_to(linked_products)
    return linked_products
