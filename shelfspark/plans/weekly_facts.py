"""Weekly fact table of price, units sold and reviews per product, partitioned by week."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, date_add, lit, struct, to_json, when

from shelfspark.analysis.sales import compute_counter_deltas
from shelfspark.concurrency import run_concurrently
from shelfspark.functions.dates import week_start
from shelfspark.functions.shop import positive_or_null, has_known_date, rating
from shelfspark.operators.joins import build_key_filter
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_tables
from shelfspark.sources.partitioned import PartitionedTable
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse

FACT_INPUTS = ("products", "price_history", "sales_counters", "reviews")

_FACT_SCHEMA = (
    "prd_id bigint, week_start date, brand string, ctg_1 string, min_price bigint, units bigint, reviews bigint, "
    "avg_rate double"
)


def aggregate_product_weeks(
    products: DataFrame, prices: DataFrame, counters: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate prices, sales and reviews by `prd_id` and week, flagging known products with `is_stored`.

    `week_start` is null for rows excluded from the facts: those missing a price, sales counter or review date.
    """
    price = positive_or_null("lowest_price")
    null_week = lit(None).cast("date")

    def select_measures(rows: DataFrame, week: Column, **measures: Column) -> DataFrame:
        return rows.select(
            "prd_id",
            week.alias("week_start"),
            *[col.alias(name) for name, col in measures.items()],
        )

    observations = [
        select_measures(
            prices, when(price.isNotNull(), week_start("price_date")), price=price
        ),
        select_measures(
            compute_counter_deltas(counters), F.col("week_start"), units=F.col("units")
        ),
        select_measures(counters.filter(F.col("sales_6months").isNull()), null_week),
        select_measures(
            reviews,
            when(has_known_date(), week_start("review_date")),
            review=lit(True),
            rate=rating(),
        ),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), observations
        )
        .groupBy("prd_id", "week_start")
        .agg(
            F.min("price").alias("min_price"),
            F.sum("units").alias("units"),
            count("review").alias("reviews"),
            avg("rate").alias("avg_rate"),
        )
        .join(
            products.select("prd_id", "brand", "ctg_1", lit(True).alias("is_stored")),
            "prd_id",
            "left",
        )
        .fillna({"is_stored": False})
    )


def get_rejected_rows(
    unknown_ids: DataFrame, prices: DataFrame, counters: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return undated reviews and rows of unknown products as JSON, with their source table and rejection reason."""
    prefilter = build_key_filter(unknown_ids, ["prd_id"])

    def build_rejects(
        table_name: str, reason: str, rows: DataFrame, how: str
    ) -> DataFrame:
        columns = [lit(table_name), lit(reason), to_json(struct(*rows.columns))]
        return (
            rows.join(unknown_ids, "prd_id", how)
            .select(*columns)
            .toDF("table_name", "reason", "row")
        )

    tables = zip(FACT_INPUTS[1:], (prices, counters, reviews))
    unmatched = [
        build_rejects(name, "unknown_product", prefilter(rows), "left_semi")
        for name, rows in tables
    ]
    return reduce(
        DataFrame.union,
        unmatched,
        build_rejects(
            "reviews", "undated", reviews.filter(~has_known_date()), "left_anti"
        ),
    )


def weekly_facts_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the weekly fact table, partitioned by `week_start`."""
    return PartitionedTable(
        warehouse.spark, f"{warehouse.root}/weekly_facts", _FACT_SCHEMA, ["week_start"]
    )


def fact_rejects_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table holding the latest run's `get_rejected_rows` output."""
    return warehouse.side_table(
        "rejects/weekly_facts", "table_name string, reason string, row string"
    )


def write_weekly_facts(
    inputs: Sequence[DataFrame],
    warehouse: Warehouse,
    first_week: str | None = None,
    last_week: str | None = None,
) -> DataFrame:
    """Write and return the facts built from `FACT_INPUTS`, overwriting only the week partitions they cover.

    `first_week` and `last_week` are inclusive bounds, each given as any day of its week ('YYYY-MM-DD'). Earlier prices
    and reviews are skipped. Earlier counters are still read, because weekly units are deltas from the previous reading.
    """

    def meets_lower_bound(date_col: str) -> Column:
        return (
            F.col(date_col) >= week_start(lit(first_week)) if first_week else lit(True)
        )

    def meets_upper_bound(date_col: str) -> Column:
        return (
            F.col(date_col) < date_add(week_start(lit(last_week)), 7)
            if last_week
            else lit(True)
        )

    def is_in_range(date_col: str) -> Column:
        return meets_lower_bound(date_col) & meets_upper_bound(date_col)

    products, prices, counters, reviews = inputs
    prices, counters = prices.filter(is_in_range("price_date")), counters.filter(
        meets_upper_bound("crawling_date")
    )
    reviews = reviews.filter(
        has_known_date() & is_in_range("review_date")
        | ~has_known_date() & is_in_range("crawling_date")
    )
    aggregates = checkpoint(
        aggregate_product_weeks(products, prices, counters, reviews)
    )
    facts = (
        aggregates.filter(F.col("is_stored") & is_in_range("week_start"))
        .dropna(subset="week_start")
        .drop("is_stored")
    )

    def write_rejects() -> None:
        unknown_ids = aggregates.filter(~F.col("is_stored")).select("prd_id").distinct()
        rejects = get_rejected_rows(
            unknown_ids,
            prices,
            counters.filter(meets_lower_bound("crawling_date")),
            reviews,
        )
        fact_rejects_table(warehouse).replace(rejects)

    run_concurrently(
        warehouse.spark,
        lambda: weekly_facts_table(warehouse).replace_folders(facts),
        write_rejects,
    )
    return facts


@query
def weekly_product_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_week: str | None = None,
    last_week: str | None = None,
) -> DataFrame:
    """Write each product's weekly lowest price, units sold, review count and average rating, partitioned by week."""
    warehouse = Warehouse(spark, output_dir)
    write_weekly_facts(
        read_tables(spark, data_dir, *FACT_INPUTS), warehouse, first_week, last_week
    )
    return weekly_facts_table(warehouse).read()
