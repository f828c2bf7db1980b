"""Streaming jobs that join offer pages to store pages and track each store's sales counter."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lead,
    lit,
    row_number,
    stack,
    when,
)

from shelfspark.concurrency import run_concurrently
from shelfspark.extract.offer_pages import store_links
from shelfspark.extract.store_pages import store_readings
from shelfspark.functions.dates import from_epoch_millis, micros_between
from shelfspark.functions.shop import SERIES_KEY
from shelfspark.operators.joins import lookup
from shelfspark.queries import query
from shelfspark.sources.bucketed import BucketedTable
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse
from shelfspark.streaming.feeds import StreamJob
from shelfspark.streaming.memory import build_period_expr, collect_periods, save

# A store page matches an offer page if it was fetched at most this long after the offer page.
MATCH_WINDOW_MICROS = 10 * 60 * 1_000_000

_LINK_SCHEMA = "page_id bigint, fetched_at timestamp_ntz, product_url string, option_name string, store_url string"
_READING_SCHEMA = (
    "store_url string, read_at timestamp_ntz, sales_3days bigint, sales_6months bigint"
)


def match_readings(links: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each store link to the readings for its URL taken up to `MATCH_WINDOW_MICROS` after its page was fetched.

    This range join uses time bins of that length. Each link is compared only with readings in its own bin and the
    next, which avoids comparing every link with every reading for frequently crawled URLs.
    """
    epoch = from_epoch_millis(lit(0))
    link_bin, reading_bin = (
        floor(micros_between(epoch, col(c)) / MATCH_WINDOW_MICROS)
        for c in ("fetched_at", "read_at")
    )
    return (
        links.withColumn("slot", explode(array(link_bin, link_bin + 1)))
        .transform(
            lookup, readings.withColumn("slot", reading_bin), ["store_url", "slot"]
        )
        .filter(
            micros_between(col("fetched_at"), col("read_at")).between(
                0, MATCH_WINDOW_MICROS
            )
        )
    )


def captured_sales(warehouse: Warehouse) -> VersionedTable:
    """Return the table of sales readings, with one row per matched offer page and store page."""
    schema = f"page_id bigint, fetch_id bigint, product_url string, option_name string, {_READING_SCHEMA}"
    return warehouse.side_table("captured_sales", schema)


def _get_days_with_adjacent(batch_df: DataFrame, table: VersionedTable) -> set[int]:
    return {
        day + offset
        for day in collect_periods(batch_df, table)
        for offset in (-1, 0, 1)
    }


def capture_sales(pages: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Save a batch's store links and readings as join state, and append the new matches from either side."""
    links = warehouse.side_table(
        "store_links", _LINK_SCHEMA, period=build_period_expr("fetched_at")
    )
    readings = warehouse.side_table(
        "store_readings",
        f"fetch_id bigint, {_READING_SCHEMA}",
        (),
        build_period_expr("read_at"),
    )
    parsed_links = store_links(pages).drop("cell_no")
    parsed_readings = store_readings(pages.filter(col("fetch_id").isNotNull())).filter(
        col("verdict") == "ok"
    )
    parsed_readings = parsed_readings.withColumnsRenamed(
        {"url": "store_url", "fetched_at": "read_at"}
    )
    run_concurrently(
        warehouse.spark,
        partial(save, links, parsed_links.distinct(), label),
        partial(save, readings, parsed_readings, label),
    )
    new_links = links.written(label)
    new_readings = readings.written(label)
    new_link_matches = match_readings(
        new_links, readings.read(periods=_get_days_with_adjacent(new_links, links))
    )
    existing_links = links.read(
        before=label, periods=_get_days_with_adjacent(new_readings, readings)
    )
    save(
        captured_sales(warehouse),
        new_link_matches.unionByName(match_readings(existing_links, new_readings)),
        label,
    )


def current_counters(warehouse: Warehouse) -> BucketedTable:
    """Return the table of each series' last two daily counters and the units sold between them (null on a reset)."""
    schema = (
        "prd_id bigint, url string, option_name string, last_date date, counter bigint, previous_date date, "
        "previous_counter bigint, units bigint, is_reset boolean"
    )
    return BucketedTable(
        warehouse.spark,
        f"{warehouse.root}/current_counters",
        schema,
        SERIES_KEY,
        SERIES_KEY,
    )


def track_counters(readings: DataFrame, warehouse: Warehouse, label: str) -> None:
    """Update the series in a batch, reading only their buckets. Each needs only its two latest dates as state."""
    table = current_counters(warehouse)
    batch_df = readings.select(*SERIES_KEY, "crawling_date", "sales_6months").toDF(
        *SERIES_KEY, "last_date", "counter"
    )
    state_df = table.covering(batch_df.select(*SERIES_KEY).distinct())
    unpivot_expr = stack(
        lit(2), "last_date", "counter", "previous_date", "previous_counter"
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("last_date"))
    window_cols = {
        "age": row_number().over(series_window),
        "previous_date": lead("last_date").over(series_window),
        "previous_counter": lead("counter").over(series_window),
    }
    delta = col("counter") - col("previous_counter")
    latest_df = (
        batch_df.union(state_df.select(*SERIES_KEY, unpivot_expr))
        .dropna(subset="counter")
        .groupBy(*SERIES_KEY, "last_date")
        .agg(F.max("counter").alias("counter"))
        .withColumns(window_cols)
        .filter(col("age") == 1)
        .withColumns(
            {
                "units": when(delta >= 0, delta),
                "is_reset": coalesce(delta < 0, lit(False)),
            }
        )
    )
    table.append(latest_df, label)
    table.tidy()


SALES_CAPTURE = StreamJob("sales_capture", capture_sales, ["shop_pages", "store_pages"])
COUNTER_CHANGES = StreamJob("counter_changes", track_counters, ["sales_counters"])


@query
def stream_sales_capture(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream offer pages and store pages, and return the sales readings for the matched pairs."""
    return captured_sales(SALES_CAPTURE.replay(spark, data_dir, output_dir)).read()


@query
def stream_counter_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream sales readings, which may arrive out of order, and return each series' latest counter and delta."""
    return (
        current_counters(COUNTER_CHANGES.replay(spark, data_dir, output_dir))
        .read()
        .drop("previous_counter")
    )
