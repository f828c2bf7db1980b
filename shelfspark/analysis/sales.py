"""Unit sales derived from the cumulative counters that stores publish."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    inline,
    lag,
    lit,
    min_by,
    nullif,
    split_part,
    struct,
    try_divide,
    when,
)

from shelfspark.analysis.catalog import get_product_brands, get_product_categories
from shelfspark.analysis.prices import join_price_as_of
from shelfspark.functions.dates import previous_week_value, week_start, weeks_between
from shelfspark.functions.shop import SERIES_KEY, brand_key, rating
from shelfspark.functions.text import UNKNOWN, is_blank, null_to_empty
from shelfspark.operators.joins import lookup
from shelfspark.operators.ranking import top_per_group
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_table, read_tables

_MARKET_KEY = ["ctg_1", "week_start"]


def aggregate_daily_counters(readings: DataFrame) -> DataFrame:
    """Return each counter's maximum per series and `crawling_date`; null if it has no non-negative value."""
    max_counters = [
        F.max(when(col(name) >= 0, col(name))).alias(name)
        for name in ("sales_3days", "sales_6months")
    ]
    return readings.groupBy(*SERIES_KEY, "crawling_date").agg(*max_counters)


def aggregate_weekly_counters(readings: DataFrame) -> DataFrame:
    """Return the latest `counter` reading per series and week, breaking same-day ties by highest value."""
    latest = F.max(struct("crawling_date", "sales_6months"))["sales_6months"]
    return (
        readings.filter(col("sales_6months").isNotNull())
        .groupBy(*SERIES_KEY, week_start("crawling_date").alias("week_start"))
        .agg(latest.alias("counter"))
    )


def compute_counter_deltas(readings: DataFrame) -> DataFrame:
    """Return `aggregate_weekly_counters` with the `units` sold since the series' previous weekly reading.

    A decrease means the store reset the counter, so sales for that interval are unknown.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    delta = col("counter") - lag("counter").over(series_window)
    return aggregate_weekly_counters(readings).withColumns(
        {
            "gap_weeks": weeks_between(
                lag("week_start").over(series_window), "week_start"
            ),
            "units": when(delta >= 0, delta),
            "is_reset": coalesce(delta < 0, lit(False)),
        }
    )


def compute_weekly_units(readings: DataFrame) -> DataFrame:
    """Sum `units` across series for each product and week with a reading; null if unknown for every series."""
    return (
        compute_counter_deltas(readings)
        .groupBy("prd_id", "week_start")
        .agg(F.sum("units").alias("units"))
    )


def _compute_previous_ranks(best_sellers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each best seller's previous-week rank by counting products at or above it, avoiding a full ranking."""
    previous_sales = struct(
        col("prd_id").alias("leader"), col("units_before").alias("leader_units")
    )
    # The top-N limit bounds the best sellers per market, so they can be collected into one row.
    best_sellers_by_market = (
        best_sellers.filter(col("units_before").isNotNull())
        .groupBy("ctg_1", date_sub("week_start", 7).alias("week_start"))
        .agg(collect_list(previous_sales).alias("leaders"))
    )
    ranks_at_or_above = (col("units") > col("leader_units")) | (
        (col("units") == col("leader_units")) & (col("prd_id") <= col("leader"))
    )
    return (
        lookup(sales, checkpoint(best_sellers_by_market), _MARKET_KEY)
        .select("week_start", "prd_id", "units", inline("leaders"))
        .filter(ranks_at_or_above)
        .groupBy(
            col("leader").alias("prd_id"), date_add("week_start", 7).alias("week_start")
        )
        .agg(count("*").cast("int").alias("place_before"))
    )


def rank_best_sellers(
    readings: DataFrame, products: DataFrame, places: int = 10
) -> DataFrame:
    """Rank weekly best sellers per top-level category, with their previous-week rank even if outside the top N."""
    sales = checkpoint(
        compute_weekly_units(readings)
        .filter(col("units") > 0)
        .withColumn("units_before", previous_week_value("units", "prd_id"))
        .join(get_product_categories(products), "prd_id")
    )
    best_sellers = top_per_group(sales, _MARKET_KEY, [desc("units"), "prd_id"], places)
    return (
        best_sellers.join(
            _compute_previous_ranks(best_sellers, sales),
            ["prd_id", "week_start"],
            "left",
        )
        .join(products.select("prd_id", "name"), "prd_id")
        .select(*_MARKET_KEY, "place", "prd_id", "name", "units", "place_before")
    )


def compute_revenue_shares(
    readings: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute units, revenue and market share per top-level category, week and brand, using prices as of Sunday."""
    brands = products.filter(~is_blank("brand") & ~is_blank("ctg_1")).withColumn(
        "brand_key", brand_key()
    )
    sales = (
        compute_weekly_units(readings)
        .filter(col("units").isNotNull())
        .withColumn("sunday", date_add("week_start", 6))
    )
    revenues = checkpoint(
        join_price_as_of(sales, "sunday", history)
        .join(brands.select("prd_id", "ctg_1", "brand_key"), "prd_id")
        .groupBy(*_MARKET_KEY, "brand_key")
        .agg(
            F.sum("units").alias("units"),
            F.sum(col("units") * coalesce("price", lit(0))).alias("revenue"),
            F.sum(when(col("price").isNull(), col("units")).otherwise(0)).alias(
                "unpriced_units"
            ),
        )
    )
    market_totals = revenues.groupBy(*_MARKET_KEY).agg(
        F.sum("revenue").alias("market_revenue")
    )
    share = try_divide("revenue", "market_revenue")
    return lookup(revenues, market_totals, _MARKET_KEY).select(
        *revenues.columns, share.alias("revenue_share")
    )


def _store() -> Column:
    """Extract STORE from a series URL of the form 'https://host/STORE/goods/N'."""
    return coalesce(
        nullif(split_part("url", lit("/"), lit(4)), lit("")), lit(UNKNOWN)
    ).alias("store")


def compute_store_concentration(readings: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each brand's top store and Herfindahl index (the sum of squared store shares)."""
    units_sold = col("sold")
    return (
        compute_counter_deltas(readings)
        .filter(col("units") > 0)
        .groupBy("prd_id", _store())
        .agg(F.sum("units").alias("sold"))
        .transform(lookup, get_product_brands(products), ["prd_id"])
        .groupBy("brand_key", "store")
        .agg(F.sum(units_sold).alias("sold"))
        .groupBy("brand_key")
        .agg(
            count("*").alias("stores"),
            F.sum(units_sold).alias("units"),
            min_by("store", struct(-units_sold, "store")).alias("top_store"),
            (F.max(units_sold) / F.sum(units_sold)).alias("top_share"),
            (F.sum(units_sold**2) / F.sum(units_sold) ** 2).alias("concentration"),
        )
    )


def reconcile_counters(readings: DataFrame) -> DataFrame:
    """Reconcile each store's units from cumulative counters (`counted`) and three-day counters (`implied`).

    The daily rate between two readings comes from the mean of their three-day counts. Periods with a reset or a
    missing counter are excluded. A `ratio` far from 1 means that one of the store's counters is unreliable.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("crawling_date")
    daily_rate = (col("recent") + lag("recent").over(series_window)) / 6
    period_metrics = {
        "counted": col("counter") - lag("counter").over(series_window),
        "implied": daily_rate
        * datediff("crawling_date", lag("crawling_date").over(series_window)),
    }
    return (
        readings.groupBy(*SERIES_KEY, "crawling_date")
        .agg(
            F.max("sales_3days").alias("recent"),
            F.max("sales_6months").alias("counter"),
        )
        .withColumns(period_metrics)
        .filter((col("counted") >= 0) & (col("implied") >= 0))
        .groupBy(_store())
        .agg(
            count("*").alias("periods"),
            *[F.sum(name).alias(name) for name in period_metrics]
        )
        .withColumn("ratio", try_divide("counted", "implied"))
    )


def compute_option_popularity(readings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute units, unit share, review count and average rating for each product option with sales or reviews.

    Units and share are null rather than 0 when an option's sales cannot be derived from any counter.
    """
    option_key = ["prd_id", "option_name"]
    sales = (
        compute_counter_deltas(readings)
        .dropna(subset="units")
        .groupBy(*option_key)
        .agg(F.sum("units").alias("units"))
    )
    review_stats = reviews.groupBy(
        "prd_id", null_to_empty("review_option").alias("option_name")
    ).agg(count("*").alias("reviews"), avg(rating()).alias("avg_rate"))
    options = checkpoint(
        sales.join(review_stats, option_key, "full").fillna({"reviews": 0})
    )
    totals = options.groupBy("prd_id").agg(F.sum("units").alias("product_units"))
    unit_share = try_divide("units", "product_units").alias("unit_share")
    return lookup(options, totals, ["prd_id"]).select(
        *option_key, "units", unit_share, "reviews", "avg_rate"
    )


@query
def weekly_sales_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly units sold per store offer from its cumulative counter, flagging counter resets."""
    return compute_counter_deltas(read_table(spark, data_dir, "sales_counters"))


@query
def weekly_best_sellers(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Report the top `places` products by units per top-level category and week, with their previous-week rank."""
    return rank_best_sellers(
        *read_tables(spark, data_dir, "sales_counters", "products"), places
    )


@query
def brand_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's estimated weekly revenue and market share within a top-level category."""
    return compute_revenue_shares(
        *read_tables(spark, data_dir, "sales_counters", "price_history", "products")
    )


@query
def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each brand's sales are across stores."""
    return compute_store_concentration(
        *read_tables(spark, data_dir, "sales_counters", "products")
    )


@query
def store_counter_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each store's three-day and cumulative counters for consistency, to validate derived unit sales."""
    return reconcile_counters(read_table(spark, data_dir, "sales_counters"))


@query
def option_sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's sales mix and average rating by option."""
    return compute_option_popularity(
        *read_tables(spark, data_dir, "sales_counters", "reviews")
    )
