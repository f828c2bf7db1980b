"""Merge duplicate products created by a rename, identifying them by their shared URL."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, to_json

from shelfspark.analysis.audits import TABLE_AUDIT_RULES
from shelfspark.concurrency import run_concurrently
from shelfspark.functions.text import is_blank
from shelfspark.operators.joins import sparse_join, build_key_filter, lookup
from shelfspark.operators.merge import first_per_key, last_per_key, filter_new_rows
from shelfspark.plans.stored_keys import respellings
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.schemas import STORED_TABLES
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse, new_run_id

# Child tables whose product ids are remapped by a merge, and each one's row count column in the report.
_ROW_COUNT_COLUMNS = {
    "product_options": "option_rows",
    "price_history": "price_rows",
    "reviews": "review_rows",
    "sales_counters": "counter_rows",
}


def merged_ids_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table mapping every product in a merged group to the group's surviving id."""
    return warehouse.side_table(
        "merged_products", "former_id bigint, former_name string, kept_id bigint"
    )


def removed_rows_table(warehouse: Warehouse, name: str) -> VersionedTable:
    """Return the rejects table holding the rows that merges removed from table `name`, serialised as JSON."""
    return warehouse.side_table(
        f"rejects/merged_{name}", "table_name string, kept_id bigint, row string"
    )


def _group_members(products: DataFrame) -> DataFrame:
    products_with_url = products.filter(~is_blank("url"))
    groups = products_with_url.groupBy("url").agg(
        F.min("prd_id").alias("kept_id"), count("*").alias("members")
    )
    members = lookup(
        products_with_url.select("prd_id", "name", "url"),
        checkpoint(groups.filter("members > 1")),
        ["url"],
    )
    return members.withColumnsRenamed({"prd_id": "former_id", "name": "former_name"})


def _filter_merged_products(df: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the rows of merged products with their `kept_id`, filtering first to avoid shuffling other rows."""
    return lookup(build_key_filter(moves, ["prd_id"])(df), moves, ["prd_id"])


def _union_remapped_rows(
    df: DataFrame, moves: DataFrame, surviving_rows: DataFrame
) -> DataFrame:
    unchanged_rows = sparse_join(df, moves, ["prd_id"], "left_anti")
    return unchanged_rows.unionByName(
        surviving_rows.withColumn("prd_id", col("kept_id")).select(*df.columns)
    )


def _merge_table(
    warehouse: Warehouse, name: str, moves: DataFrame, run_id: str
) -> None:
    """Remap a table's product ids. On a key conflict between merged products, keep the lowest former id's rows."""
    table = warehouse.table(name)
    if table.has(run_id):
        return
    df = table.read()
    remapped = _filter_merged_products(df, moves).withColumns(
        {"former_id": col("prd_id"), "prd_id": col("kept_id")}
    )
    keyed = checkpoint(
        remapped.withColumn("key", TABLE_AUDIT_RULES[name].key()).withColumn(
            "prd_id", col("former_id")
        )
    )
    with_min_id = lookup(
        keyed, keyed.groupBy("key").agg(F.min("former_id").alias("winner")), ["key"]
    )
    is_survivor = col("former_id") == col("winner")
    reject_columns = {"table_name": lit(name), "row": to_json(struct(*df.columns))}
    removed_rows_table(warehouse, name).append(
        with_min_id.filter(~is_survivor).withColumns(reject_columns), run_id
    )
    table.replace(
        _union_remapped_rows(df, moves, with_min_id.filter(is_survivor)), run_id
    )


def _save_merged_name_aliases(warehouse: Warehouse, run_id: str) -> None:
    """Map the names removed by the merge, and their existing aliases, to the surviving name for later loads."""
    products = warehouse.table("products").written(run_id)
    alias_table = respellings(warehouse)
    if alias_table.has(run_id):
        return
    members = (
        merged_ids_table(warehouse)
        .written(run_id)
        .withColumnRenamed("former_name", "name")
    )
    removed_names = checkpoint(
        filter_new_rows(
            first_per_key(members, ["name"], ["former_id"]), products, ["name"]
        )
    )
    surviving_names = products.select("prd_id", "name").toDF("kept_id", "stored_name")
    new_aliases = checkpoint(
        lookup(removed_names, surviving_names, ["kept_id"]).select(
            "name", "stored_name"
        )
    )
    remapped_aliases = lookup(
        alias_table.read().toDF("respelling", "name"), new_aliases, ["name"]
    ).select("respelling", "stored_name")
    alias_table.append(new_aliases.union(remapped_aliases).distinct(), run_id)


def merge_duplicate_products(warehouse: Warehouse, run_id: str) -> None:
    """Merge products that share a URL, keeping the lowest id and the most recently crawled values.

    The other names are saved as aliases in `respellings` so that the next crawl does not reinsert them. The id mapping
    is written first, then the child tables, then the products, all under `run_id`, so an interrupted run can resume.
    """
    products = warehouse.table("products")
    id_map = merged_ids_table(warehouse)
    existing_products = products.read(before=run_id)
    id_map.append(_group_members(existing_products), run_id)
    moves = id_map.written(run_id).select(col("former_id").alias("prd_id"), "kept_id")
    run_concurrently(
        warehouse.spark,
        *[
            partial(_merge_table, warehouse, name, moves, run_id)
            for name in _ROW_COUNT_COLUMNS
        ],
    )
    latest_products = last_per_key(
        _filter_merged_products(existing_products, moves),
        ["kept_id"],
        ["crawling_date", "prd_id"],
    )
    products.replace(
        _union_remapped_rows(existing_products, moves, latest_products), run_id
    )
    _save_merged_name_aliases(warehouse, run_id)


@query
def renamed_product_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge renamed products with their options, prices, reviews and sales, and count each product's rows."""
    run_id = run_id or new_run_id()
    warehouse = Warehouse.imported(spark, data_dir, *STORED_TABLES, root=output_dir)
    merge_duplicate_products(warehouse, run_id)

    metric_sources = [
        ("members", merged_ids_table(warehouse).written(run_id).select("kept_id")),
        *[
            (metric, warehouse.table(name).written(run_id).select("prd_id"))
            for name, metric in _ROW_COUNT_COLUMNS.items()
        ],
        *[
            (
                "dropped_rows",
                removed_rows_table(warehouse, name).written(run_id).select("kept_id"),
            )
            for name in _ROW_COUNT_COLUMNS
        ],
    ]
    metric_rows = reduce(
        DataFrame.union,
        [
            ids.toDF("prd_id").withColumn("figure", lit(metric))
            for metric, ids in metric_sources
        ],
    )
    counts = metric_rows.groupBy("prd_id").agg(
        *[count_if(col("figure") == name).alias(name) for name in dict(metric_sources)]
    )
    products = warehouse.table("products").written(run_id).select("prd_id", "name")
    return (
        products.join(counts, "prd_id", "left")
        .fillna(0)
        .withColumn("members", greatest("members", lit(1)))
    )
