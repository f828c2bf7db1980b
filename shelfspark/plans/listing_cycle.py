"""Weekly listing load. Each new week resets the work list so that completed categories are crawled again."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, when

from shelfspark.crawl.work_list import is_pending, mark_done, reopened
from shelfspark.extract.listings import ITEM_KEY
from shelfspark.functions.dates import week_start
from shelfspark.plans.listing_load import (
    SITE,
    CategoriesFailed,
    listing_folders,
    load_responses,
    write_pending_listings,
)
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, temporary_checkpoints
from shelfspark.sources.inputs import read_table
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse

_WEEK_LABEL_PREFIX = "week-"


def week_status_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table recording whether each item was pending before each week's load and done after it."""
    schema = "week_start date, ctg_id bigint, product_set string, was_pending boolean, is_done boolean"
    return warehouse.side_table("listing_weeks", schema, ["week_start", *ITEM_KEY])


def _save_week_status(
    warehouse: Warehouse,
    monday: datetime.date,
    final_work_list: DataFrame,
    label: str = "",
) -> None:
    initial_work_list = warehouse.table("work_list").written(
        f"{_WEEK_LABEL_PREFIX}{monday}"
    )
    final_status = final_work_list.select(
        *ITEM_KEY, (~is_pending()).alias("is_done"), lit(monday).alias("week_start")
    )
    week_status_table(warehouse).append(
        initial_work_list.select(*ITEM_KEY, is_pending().alias("was_pending")).join(
            final_status, ITEM_KEY
        ),
        label,
    )


def _backfill_earlier_week(
    responses: DataFrame, warehouse: Warehouse, monday: datetime.date, site: str
) -> None:
    """Load the items that are still pending according to an earlier week's saved status.

    The current work list belongs to a later week and is not modified.
    """
    already_done = (
        week_status_table(warehouse)
        .read()
        .filter((col("week_start") == monday) & col("is_done"))
    )
    restored_work_list = checkpoint(
        mark_done(
            warehouse.table("work_list").written(f"{_WEEK_LABEL_PREFIX}{monday}"),
            already_done,
        )
    )
    newly_done, failed_categories = write_pending_listings(
        responses, warehouse, site=site, work_list=restored_work_list
    )
    if not newly_done.isEmpty():
        _save_week_status(warehouse, monday, mark_done(restored_work_list, newly_done))
    if failed_categories:
        raise CategoriesFailed(failed_categories)


def _load_latest_week(
    responses: DataFrame, warehouse: Warehouse, monday: datetime.date, site: str
) -> None:
    work_list = warehouse.table("work_list")
    label = f"{_WEEK_LABEL_PREFIX}{monday}"
    failure = None
    work_list.replace(
        (
            reopened(work_list.read())
            if work_list.last_label(_WEEK_LABEL_PREFIX)
            else work_list.read()
        ),
        label,
    )
    try:
        load_responses(responses, warehouse, site=site)
    except CategoriesFailed as error:
        failure = error
    _save_week_status(
        warehouse, monday, work_list.read(), f"{label}-{work_list.last_write()}"
    )
    if failure:
        raise failure


def load_listing_week(
    responses: DataFrame, warehouse: Warehouse, day: datetime.date, site: str = SITE
) -> None:
    """Load the responses crawled in the week of `day` into the archive, for the items in the warehouse's work list.

    The first week uses the work list as is, and each later week resets it once. Any week already started can be rerun,
    after an interruption or failure or as more responses arrive, and loads only what is missing. An earlier week that
    was never started is rejected. `CategoriesFailed` is raised only after the other categories' statuses are saved.
    """
    monday = day - datetime.timedelta(days=day.weekday())
    work_list = warehouse.table("work_list")
    label = f"{_WEEK_LABEL_PREFIX}{monday}"
    latest_label = work_list.last_label(_WEEK_LABEL_PREFIX)
    if label < latest_label and not work_list.has(label):
        raise ValueError(
            f"the work list is already in {latest_label}; use the backfill for the week of {monday}"
        )
    week_responses = responses.filter(
        col("crawl_date").between(monday, monday + datetime.timedelta(days=6))
    )
    with temporary_checkpoints(warehouse.spark):
        (_backfill_earlier_week if label < latest_label else _load_latest_week)(
            week_responses, warehouse, monday, site
        )


def load_listing_weeks(
    responses: DataFrame, warehouse: Warehouse, site: str = SITE
) -> None:
    """Load each week of responses in order. Category failures don't block other categories and are raised at the end."""
    failed_categories = set()
    for monday in sorted(
        responses.agg(collect_set(week_start("crawl_date"))).first()[0]
    ):
        try:
            load_listing_week(responses, warehouse, monday, site)
        except CategoriesFailed as error:
            failed_categories.update(error.categories)
    if failed_categories:
        raise CategoriesFailed(sorted(failed_categories))


@query
def weekly_listing_cycle(
    spark: SparkSession, data_dir: str, site: str = SITE, output_dir: str | None = None
) -> DataFrame:
    """Load the listing responses week by week, and return each item's status and saved row count per week."""
    warehouse = Warehouse.imported(spark, data_dir, "work_list", root=output_dir)
    responses = read_table(spark, data_dir, "listing_responses")
    week = week_start("crawl_date").alias("week_start")
    load_listing_weeks(responses, warehouse, site)

    archived = listing_folders(warehouse).read().filter(col("site") == site)
    row_counts = archived.groupBy(week, *ITEM_KEY).agg(count("*").alias("saved_rows"))
    loaded_week = when(col("was_pending") & col("is_done"), col("week_start"))
    return (
        week_status_table(warehouse)
        .read()
        .join(row_counts, ["week_start", *ITEM_KEY], "left")
        .fillna({"saved_rows": 0})
        .withColumn(
            "last_loaded_week",
            F.max(loaded_week).over(
                Window.partitionBy(*ITEM_KEY).orderBy("week_start")
            ),
        )
    )
