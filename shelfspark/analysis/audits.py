"""Data quality checks for the stored tables: duplicate keys, orphan rows, missing values and missing reviews."""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    struct,
    to_json,
    when,
)

from shelfspark.analysis.catalog import find_unknown_products
from shelfspark.concurrency import run_concurrently
from shelfspark.functions.shop import (
    SERIES_KEY,
    positive_or_null,
    has_known_date,
    rating,
    review_dedup_key,
)
from shelfspark.operators.joins import build_key_filter, lookup
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, checkpoint_concurrently, write_table
from shelfspark.sources.inputs import read_table, read_tables


class TableAuditRule(NamedTuple):
    """A table's unique key and required value expression (null when the value is invalid).

    Tables with wide rows set `row_id`, so full rows are fetched only after they fail a check.
    """

    key: Callable[[], Column]
    usable_value: Callable[[], Column]
    row_id: str | None = None


TABLE_AUDIT_RULES = {
    "products": TableAuditRule(
        lambda: struct("name"), lambda: positive_or_null("price"), "prd_id"
    ),
    "product_options": TableAuditRule(
        lambda: struct("prd_id", "option_name"),
        lambda: positive_or_null("option_price"),
    ),
    "price_history": TableAuditRule(
        lambda: struct("prd_id", "price_date"), lambda: positive_or_null("lowest_price")
    ),
    "sales_counters": TableAuditRule(
        lambda: struct(*SERIES_KEY, "crawling_date"),
        lambda: when(col("sales_6months") >= 0, col("sales_6months")),
    ),
    "reviews": TableAuditRule(
        lambda: struct(review_dedup_key().alias("identity")), rating, "review_id"
    ),
}


def _select_audit_columns(rows: DataFrame, rule: TableAuditRule) -> DataFrame:
    """Select `prd_id`, `key`, `value` and `origin` (the row id if the rule has one, otherwise the full row)."""
    origin = col(rule.row_id) if rule.row_id else struct("*")
    return rows.select("prd_id", rule.key(), rule.usable_value(), origin).toDF(
        "prd_id", "key", "value", "origin"
    )


def _find_invalid_keys(keyed: DataFrame, unknown_products: DataFrame) -> DataFrame:
    """Return keys that are duplicated or reference an unknown product.

    In every table except `products`, rows with the same key have the same `prd_id`.
    """
    has_conflict = (F.min("value") != F.max("value")).alias("conflicts")
    key_stats = keyed.groupBy("key").agg(
        F.min("prd_id").alias("prd_id"), (count("*") > 1).alias("repeats"), has_conflict
    )
    return (
        key_stats.join(unknown_products, "prd_id", "left")
        .filter(col("repeats") | col("is_unknown"))
        .drop("prd_id")
    )


def _describe_violations(
    name: str, rows: DataFrame, keyed: DataFrame, faulty: DataFrame
) -> DataFrame:
    conditions = {
        "repeated_key": col("repeats"),
        "conflicting_values": col("conflicts"),
        "missing_value": col("value").isNull(),
        "unknown_product": col("is_unknown"),
    }
    reasons = array_compact(
        array(*[when(condition, reason) for reason, condition in conditions.items()])
    )
    violations = lookup(keyed, faulty, ["key"], "left").select(
        explode(reasons).alias("reason"), "key", "origin"
    )
    if row_id := TABLE_AUDIT_RULES[name].row_id:
        violations = checkpoint(violations.withColumnRenamed("origin", row_id))
        full_rows = build_key_filter(violations, [row_id])(rows).select(
            row_id, struct("*").alias("origin")
        )
        violations = violations.join(full_rows, row_id)
    report = violations.select(lit(name), "reason", to_json("key"), to_json("origin"))
    return report.toDF("table_name", "reason", "key", "row")


def offending_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one record per invalid row in `tables` and violation `reason`, with its `key` and `row` as JSON."""
    keyed_dfs = checkpoint_concurrently(
        *[
            _select_audit_columns(df, TABLE_AUDIT_RULES[name])
            for name, df in tables.items()
        ]
    )
    unknown_products = checkpoint(
        find_unknown_products(dict(zip(tables, keyed_dfs))["products"], *keyed_dfs)
    )
    invalid_key_dfs = checkpoint_concurrently(
        *[_find_invalid_keys(df, unknown_products) for df in keyed_dfs]
    )
    tasks = [
        partial(_describe_violations, *args)
        for args in zip(tables, tables.values(), keyed_dfs, invalid_key_dfs)
    ]
    return reduce(
        DataFrame.union, run_concurrently(unknown_products.sparkSession, *tasks)
    )


def summarize_audit(
    tables: Mapping[str, DataFrame], violations: DataFrame
) -> DataFrame:
    """Return each table's row count and the counts of violations found by `offending_rows`."""

    def sum_for_reason(reason: str, count_per_key: Column) -> Column:
        return F.sum(when(col("reason") == reason, count_per_key))

    row_counts = [
        df.agg(lit(name), count("*")).toDF("table_name", "total_rows")
        for name, df in tables.items()
    ]
    violation_counts = (
        violations.groupBy("table_name", "reason", "key")
        .count()
        .groupBy("table_name")
        .agg(
            sum_for_reason("repeated_key", col("count") - 1).alias("surplus_rows"),
            sum_for_reason("conflicting_values", lit(1)).alias("conflicting_keys"),
            sum_for_reason("missing_value", col("count")).alias("missing_values"),
            sum_for_reason("unknown_product", col("count")).alias("orphan_rows"),
        )
    )
    return (
        reduce(DataFrame.union, row_counts)
        .join(violation_counts, "table_name", "left")
        .fillna(0)
    )


def compute_review_count_gaps(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each product's displayed review count (`shown`) with its number of distinct reviews (`stored`)."""
    review_stats = reviews.groupBy("prd_id").agg(
        count_distinct(review_dedup_key()).alias("stored"),
        F.max(when(has_known_date(), col("review_date"))).alias("newest_review"),
    )
    displayed_count = positive_or_null("review_cnt")
    return (
        products.join(review_stats, "prd_id", "left")
        .fillna({"stored": 0})
        .select(
            "prd_id",
            displayed_count.alias("shown"),
            "stored",
            (displayed_count - least(displayed_count, "stored")).alias("shortfall"),
            (col("stored") / displayed_count).alias("coverage"),
            "newest_review",
        )
    )


@query
def stored_table_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the invalid rows of the five stored tables with their reasons, and return violation counts per table."""
    tables = {name: read_table(spark, data_dir, name) for name in TABLE_AUDIT_RULES}
    return summarize_audit(
        tables, write_table(offending_rows(tables), "offending_rows", output_dir)
    )


@query
def review_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's missing reviews relative to the shop's displayed count, to prioritize the next crawl."""
    return compute_review_count_gaps(
        *read_tables(spark, data_dir, "products", "reviews")
    )
