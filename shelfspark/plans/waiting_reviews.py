"""Defer reviews of late-arriving products, and load them once any job has stored the product name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfspark.analysis.catalog import product_ids
from shelfspark.extract.pages import CAPTURE_ORDER_COLUMNS
from shelfspark.functions.shop import review_dedup_key
from shelfspark.operators.joins import build_key_filter, lookup
from shelfspark.operators.merge import first_per_key, filter_new_rows
from shelfspark.plans.review_load import (
    UNKNOWN_PRODUCT,
    append_reviews,
    with_product_ids,
)
from shelfspark.plans.stored_keys import (
    lookup_product_ids,
    respellings,
    resolve_name_aliases,
)
from shelfspark.scratch import checkpoint
from shelfspark.sources.bucketed import BucketedTable
from shelfspark.sources.versioned import PART_SEPARATOR, VersionedTable
from shelfspark.sources.warehouse import Warehouse

_LEDGER_SCHEMA = (
    "name string, change bigint, prd_id bigint, identity binary, page_id bigint, fetched_at timestamp_ntz, "
    "item_no int, user_id string, review_date date, review_option string, review_title string, review_text string, "
    "review_rate double, has_image boolean"
)


def pending_review_ledger(warehouse: Warehouse) -> BucketedTable:
    """Return the ledger of deferred reviews, in which `change` sums to the number still pending.

    The first occurrence of each deferred review is recorded with a `change` of 1. Once a product name is resolved, a
    release row records its `prd_id` and the negated count of its pending reviews.

    Each write label ends with the latest versions of the product and alias tables that the write processed.
    """
    return BucketedTable(
        warehouse.spark, f"{warehouse.root}/waiting_reviews", _LEDGER_SCHEMA, ["name"]
    )


def get_pending_reviews(warehouse: Warehouse) -> DataFrame:
    """Return the reviews whose product has not been loaded yet."""
    entries = pending_review_ledger(warehouse).read()
    resolved_names = entries.filter(col("change") < 0).select("name")
    return lookup(entries, resolved_names, ["name"], "left_anti").drop(
        "change", "prd_id", "identity"
    )


def _get_name_version_label(warehouse: Warehouse) -> str:
    return "_".join(
        table.last_write()
        for table in (warehouse.table("products"), respellings(warehouse))
    )


def is_ledger_up_to_date(warehouse: Warehouse) -> bool:
    """Return whether the ledger reflects all stored product names and aliases."""
    ledger = pending_review_ledger(warehouse)
    return not ledger.exists() or ledger.last_label().endswith(
        PART_SEPARATOR + _get_name_version_label(warehouse)
    )


def _read_changes_since(table: VersionedTable, version: str) -> DataFrame:
    changes = table.added_since(version)
    return table.read() if changes is None else changes


def _read_names_since(warehouse: Warehouse, label: str) -> DataFrame:
    """Return the `name` and `prd_id` of each product or alias written since the ledger write labelled `label`."""
    products_version, _, aliases_version = label.rpartition(PART_SEPARATOR)[
        2
    ].partition("_")
    product_names = _read_changes_since(
        warehouse.table("products"), products_version
    ).select("name", "prd_id")
    if respellings(warehouse).last_write() == aliases_version:
        return product_names
    aliases = _read_changes_since(respellings(warehouse), aliases_version).toDF(
        "respelling", "name"
    )
    return product_names.union(
        lookup(aliases, lookup_product_ids(warehouse, aliases), ["name"]).select(
            "respelling", "prd_id"
        )
    )


def _build_ledger_entries(reviews: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build entries for newly deferred reviews, plus release rows for names written since the last ledger write."""
    ledger = pending_review_ledger(warehouse)
    unmatched = reviews.filter(col("reason") == UNKNOWN_PRODUCT).withColumn(
        "identity", review_dedup_key()
    )
    deferred = first_per_key(
        unmatched, ["name", "identity"], [*CAPTURE_ORDER_COLUMNS, "item_no"]
    ).withColumn("change", lit(1))
    if not ledger.exists():
        return deferred
    changed_names = _read_names_since(warehouse, ledger.last_label())
    names = unmatched.select("name").union(changed_names.select("name"))
    existing_entries = build_key_filter(names, ["name"])(ledger.covering(names))
    reversals = (
        existing_entries.groupBy("name")
        .agg((-F.sum("change")).alias("change"))
        .filter(col("change") < 0)
    )
    releases = reversals.join(product_ids(changed_names), "name")
    new_entries = filter_new_rows(
        deferred, existing_entries.hint("merge"), ["name", "identity"]
    )
    return new_entries.unionByName(releases, allowMissingColumns=True)


def load_or_defer_reviews(
    items: DataFrame, warehouse: Warehouse, label: str
) -> DataFrame:
    """Append new reviews from materialized `review_items`, plus pending reviews whose product now exists.

    Reviews of unknown products are deferred with their original capture time and page. The ledger is written first, so
    a restart can determine which reviews still need appending. Returns the items enriched by `with_product_ids`.
    """
    ledger = pending_review_ledger(warehouse)
    version_label = _get_name_version_label(warehouse)
    items = resolve_name_aliases(items, warehouse)
    reviews = checkpoint(with_product_ids(items, lookup_product_ids(warehouse, items)))
    if not ledger.last_label(f"{label}{PART_SEPARATOR}"):
        ledger.append(
            _build_ledger_entries(reviews, warehouse),
            f"{label}{PART_SEPARATOR}{version_label}",
        )
    releases = ledger.written(label).filter(col("change") < 0).select("name", "prd_id")
    released_reviews = lookup(
        ledger.covering(releases).filter(col("change") > 0).drop("prd_id"),
        releases,
        ["name"],
    )
    append_reviews(
        reviews.unionByName(released_reviews, allowMissingColumns=True),
        warehouse,
        label,
    )
    ledger.tidy()
    return reviews
