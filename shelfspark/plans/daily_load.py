"""Incrementally load crawls one day at a time, at a cost proportional to each day's rows.

Each daily load looks up its keys in the indexes, reading only the matching buckets, and appends to the tables. A
backlog is parsed once and partitioned by day. The daily report is written last and serves as the completion marker.

A day with many keys touches every bucket, so a backfill reads the indexes once for all days, and each day then looks
up its keys in the resulting index excerpts.
"""

import datetime
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from shelfspark.concurrency import run_concurrently
from shelfspark.extract.pages import filter_valid_rows
from shelfspark.extract.product_pages import parse_product_pages
from shelfspark.extract.review_pages import review_items
from shelfspark.functions.shop import review_dedup_key
from shelfspark.operators.joins import lookup
from shelfspark.plans.crawl_refresh import CAPTURES
from shelfspark.plans.product_load import (
    first_options,
    first_prices,
    product_rejects,
    product_updates,
    write_details,
    write_products,
)
from shelfspark.plans.review_load import UNKNOWN_PRODUCT, review_rejects
from shelfspark.plans.sales_load import link_readings, link_rejects, owned_readings
from shelfspark.plans.stored_keys import (
    build_indexes,
    lookup_product_ids,
    key_index,
    limit_to_owners,
    name_index,
    lookup_products_by_url,
    review_index,
    append_only_indexes,
    resolve_name_aliases,
)
from shelfspark.plans.waiting_reviews import (
    load_or_defer_reviews,
    is_ledger_up_to_date,
    pending_review_ledger,
)
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, temporary_checkpoints
from shelfspark.sources.indexes import Index, using_excerpts
from shelfspark.sources.inputs import check_schemas, read_tables
from shelfspark.sources.schemas import STORED_TABLES
from shelfspark.sources.versioned import VersionedTable, listing_versions_once
from shelfspark.sources.warehouse import Warehouse

_DAY_LABEL_PREFIX = "day-"
_WAITING = "waiting"

# Building excerpts costs one day's index reads plus an extra scan of the captures, so it isn't worth it for fewer days.
_MIN_BACKLOG_DAYS = 3


def _day_label(day: datetime.date) -> str:
    return f"{_DAY_LABEL_PREFIX}{day}"


def _fetch_day() -> Column:
    return col("fetched_at").cast("date")


class ParsedCaptures(NamedTuple):
    """Load inputs parsed from captured pages. Every row has a `crawling_date`."""

    product_pages: DataFrame
    review_items: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, shop_pages: DataFrame, store_pages: DataFrame) -> Self:
        """Parse the pages for all days once and checkpoint the results, partitioned by `crawling_date`."""
        parsers = [
            lambda: parse_product_pages(shop_pages),
            lambda: review_items(shop_pages).withColumn("crawling_date", _fetch_day()),
            lambda: link_readings(shop_pages, store_pages),
        ]
        checkpoint_tasks = [
            lambda parse=parse: checkpoint(parse(), ["crawling_date"])
            for parse in parsers
        ]
        return cls(*run_concurrently(shop_pages.sparkSession, *checkpoint_tasks))

    def on(self, day: datetime.date) -> Self:
        """Return the rows for `day`, reading only that day's partitions."""
        return type(self)(*[df.filter(col("crawling_date") == day) for df in self])


def day_reports_table(warehouse: Warehouse) -> VersionedTable:
    """Return the report table, with one row per completed day and table.

    `writes` holds each table's last write id, identifying the versions that the counts apply to.
    """
    schema = (
        "crawl_day date, table_name string, rows_added bigint, rows_after bigint, products_touched bigint, "
        "waiting bigint, writes string"
    )
    return warehouse.side_table("crawl_days", schema)


def _last_write_ids(warehouse: Warehouse) -> str:
    return " ".join(
        table.last_write()
        for table in (
            *map(warehouse.table, STORED_TABLES),
            pending_review_ledger(warehouse),
        )
    )


def _get_reported_row_counts(
    reports: VersionedTable, writes: str
) -> dict[str, int] | None:
    """Return the last report's table row counts and pending review count, or None if it is missing or stale."""
    last_report = (
        reports.written(reports.last_label()).filter(col("writes") == writes).collect()
    )
    row_counts = {row.table_name: row.rows_after for row in last_report}
    return (
        row_counts | {_WAITING: sum(row.waiting for row in last_report)}
        if last_report
        else None
    )


def _count_rows_before(warehouse: Warehouse, label: str) -> dict[str, int]:
    """Count each table's rows and the pending reviews as they were before the writes with this label."""
    pending_total = (
        pending_review_ledger(warehouse).read(before=label).agg(F.sum("change"))
    )
    count_tasks = [
        warehouse.table(name).read(before=label).count for name in STORED_TABLES
    ]
    return {
        _WAITING: pending_total.first()[0] or 0,
        **dict(zip(STORED_TABLES, run_concurrently(warehouse.spark, *count_tasks))),
    }


def _build_day_report(
    warehouse: Warehouse, day: datetime.date, counts_before: Mapping[str, int]
) -> DataFrame:
    label = _day_label(day)
    table_col = col("table_name")
    null_id = lit(None).cast("bigint")
    is_inserted = col("stored_id").isNull()
    changes = [
        warehouse.spark.range(1, numPartitions=1).select(
            explode(lit([*STORED_TABLES])), null_id, lit(False), "id"
        ),
        product_updates(warehouse)
        .written(label)
        .select(lit("products"), "prd_id", is_inserted, lit(0)),
        pending_review_ledger(warehouse)
        .written(label)
        .select(lit("reviews"), null_id, lit(False), "change"),
        *[
            warehouse.table(name)
            .written(label)
            .select(lit(name), "prd_id", lit(True), lit(0))
            for name in STORED_TABLES
            if name != "products"
        ],
    ]
    rows_before = coalesce(
        *[when(table_col == name, counts_before[name]) for name in STORED_TABLES]
    )
    return (
        reduce(DataFrame.union, changes)
        .toDF("table_name", "prd_id", "is_added", "change")
        .groupBy(table_col)
        .agg(
            lit(day).alias("crawl_day"),
            count_if("is_added").alias("rows_added"),
            (rows_before + count_if("is_added")).alias("rows_after"),
            count_distinct("prd_id").alias("products_touched"),
            (
                when(table_col == "reviews", counts_before[_WAITING]).otherwise(0)
                + F.sum("change")
            ).alias("waiting"),
            lit(_last_write_ids(warehouse)).alias("writes"),
        )
    )


def _write_day(parsed: ParsedCaptures, warehouse: Warehouse, label: str) -> None:
    """Write the day's products, then the tables that depend on product ids.

    Each page belongs to exactly one day, so rejects are appended without checking for duplicates.
    """

    def write_reviews() -> None:
        crawled_reviews = load_or_defer_reviews(parsed.review_items, warehouse, label)
        warehouse.rejects("reviews").append(
            review_rejects(crawled_reviews).filter(col("reason") != UNKNOWN_PRODUCT),
            label,
        )

    def write_sales_counters() -> None:
        linked_products = checkpoint(lookup_products_by_url(warehouse, parsed.links))
        key_index(warehouse, "sales_counters").insert_ignore(
            owned_readings(parsed.links, linked_products), label
        )
        warehouse.rejects("sales_counters").append(
            link_rejects(parsed.links, linked_products), label
        )

    product_pages = resolve_name_aliases(parsed.product_pages, warehouse)
    updates, *_ = run_concurrently(
        warehouse.spark,
        partial(write_products, product_pages, warehouse, label),
        lambda: warehouse.rejects("products").append(
            product_rejects(product_pages), label
        ),
        *[index.build for index in append_only_indexes(warehouse)],
    )
    details_task = partial(write_details, product_pages, updates, warehouse, label)
    run_concurrently(warehouse.spark, write_reviews, write_sales_counters, details_task)


def _load_day(parsed: ParsedCaptures, warehouse: Warehouse, day: datetime.date) -> None:
    with temporary_checkpoints(warehouse.spark), listing_versions_once():
        reports = day_reports_table(warehouse)
        last_started_label = product_updates(warehouse).last_label(_DAY_LABEL_PREFIX)
        if last_started_label not in ("", _day_label(day)) and not reports.has(
            last_started_label
        ):
            raise ValueError(
                f"{last_started_label} was stopped halfway; apply it again before {day}"
            )
        read_counts_task = partial(
            _get_reported_row_counts, reports, _last_write_ids(warehouse)
        )
        row_counts, _ = run_concurrently(
            warehouse.spark,
            read_counts_task,
            partial(_write_day, parsed.on(day), warehouse, _day_label(day)),
        )
        reports.append(
            _build_day_report(
                warehouse,
                day,
                row_counts or _count_rows_before(warehouse, _day_label(day)),
            ),
            _day_label(day),
        )


def _has_no_pending_work(warehouse: Warehouse) -> bool:
    """Return True if no interrupted load or pending review could need a stored key that is not in the captures."""
    last_started_label = product_updates(warehouse).last_label(_DAY_LABEL_PREFIX)
    return (
        not last_started_label or day_reports_table(warehouse).has(last_started_label)
    ) and is_ledger_up_to_date(warehouse)


def _limit_indexes(parsed: ParsedCaptures, warehouse: Warehouse) -> None:
    """Limit the indexes to the keys that loading these captures can look up.

    Unknown product names are assigned new ids, which cannot match any stored row.
    """
    pages, reviews = (
        filter_valid_rows(resolve_name_aliases(df, warehouse))
        for df in (parsed.product_pages, parsed.review_items)
    )

    def limit_name_index() -> DataFrame:
        names = checkpoint(
            pages.select("name").union(reviews.select("name")).distinct()
        )
        name_index(warehouse).limit_to(names)
        return checkpoint(lookup_product_ids(warehouse, names))

    def limit_index(index: Index, df: DataFrame) -> None:
        index.limit_to(checkpoint(df.select(*index.entries.bucket_by)))

    product_ids, linked_products = run_concurrently(
        warehouse.spark,
        limit_name_index,
        partial(limit_to_owners, warehouse, parsed.links),
    )
    # An existing product's URL is updated to its page's URL, so offers at that URL will be attributed to it.
    url_updates = (
        pages.select("name", "url")
        .distinct()
        .join(product_ids, "name")
        .select("prd_id", "url")
    )
    run_concurrently(
        warehouse.spark,
        partial(
            limit_index,
            key_index(warehouse, "product_options"),
            first_options(pages).join(product_ids, "name"),
        ),
        partial(
            limit_index,
            key_index(warehouse, "price_history"),
            first_prices(pages).join(product_ids, "name"),
        ),
        partial(
            limit_index,
            key_index(warehouse, "sales_counters"),
            owned_readings(parsed.links, linked_products.union(url_updates)),
        ),
        partial(
            limit_index,
            review_index(warehouse),
            lookup(reviews, product_ids, ["name"]).withColumn(
                "identity", review_dedup_key()
            ),
        ),
    )


def _load_days(
    parsed: ParsedCaptures, warehouse: Warehouse, days: Sequence[datetime.date]
) -> None:
    remaining_days = list(days)
    while remaining_days and (
        len(remaining_days) < _MIN_BACKLOG_DAYS or not _has_no_pending_work(warehouse)
    ):
        _load_day(parsed, warehouse, remaining_days.pop(0))
    if remaining_days:
        with using_excerpts():
            _limit_indexes(parsed, warehouse)
            for day in remaining_days:
                _load_day(parsed, warehouse, day)
        build_indexes(warehouse)


def backfill_days(
    shop_pages: DataFrame, store_pages: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load each day on which shop pages were fetched, in chronological order, and return those days' reports.

    Completed days are skipped without parsing their pages, and an interrupted day resumes with the tables it has not
    yet written. Reviews of unknown products are deferred until the day their product name is loaded.
    """
    reports = day_reports_table(warehouse)
    days = sorted(shop_pages.agg(collect_set(_fetch_day())).first()[0])
    if pending_days := [day for day in days if not reports.has(_day_label(day))]:
        # The range predicate can be pushed down to file statistics; the isin filter cannot.
        is_pending = _fetch_day().between(
            pending_days[0], pending_days[-1]
        ) & _fetch_day().isin(pending_days)
        with temporary_checkpoints(warehouse.spark):
            parse_task = partial(
                ParsedCaptures.of,
                shop_pages.filter(is_pending),
                store_pages.filter(is_pending),
            )
            parsed, _ = run_concurrently(
                warehouse.spark, parse_task, partial(build_indexes, warehouse)
            )
            _load_days(parsed, warehouse, pending_days)
    return reports.read().filter(col("crawl_day").isin(days)).drop("writes")


def apply_day(
    shop_pages: DataFrame,
    store_pages: DataFrame,
    warehouse: Warehouse,
    day: datetime.date,
) -> DataFrame:
    """Run `backfill_days` on the pages fetched on a single day."""
    return backfill_days(shop_pages.filter(_fetch_day() == day), store_pages, warehouse)


@query
def daily_crawl_catch_up(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill crawl days one at a time, and report the rows added and pending reviews per day and table."""
    warehouse = Warehouse(spark, output_dir)
    missing_tables = [
        name for name in STORED_TABLES if not warehouse.table(name).exists()
    ]
    check_schemas(spark, data_dir, *CAPTURES, *missing_tables)
    warehouse.import_tables(data_dir, *missing_tables)
    return backfill_days(*read_tables(spark, data_dir, *CAPTURES), warehouse)
