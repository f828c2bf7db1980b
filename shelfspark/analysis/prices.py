"""Price time series. All are built on daily prices, so a product's window holds at most one row per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    last,
    lit,
    ln,
    max_by,
    percentile_approx,
    struct,
    unix_date,
)

from shelfspark.analysis.catalog import get_product_categories
from shelfspark.functions.dates import previous_week_value, week_start
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table, read_tables


def day_prices(history: DataFrame) -> DataFrame:
    """Return the lowest positive `price` per product and `price_date`, omitting days without one."""
    valid_prices = history.filter(col("lowest_price") > 0)
    return valid_prices.groupBy("prd_id", "price_date").agg(
        F.min("lowest_price").alias("price")
    )


def aggregate_weekly_prices(history: DataFrame) -> DataFrame:
    """Aggregate daily prices per product and week: count, min, mean, max, and the closing price with its date."""
    return (
        day_prices(history)
        .groupBy("prd_id", week_start("price_date").alias("week_start"))
        .agg(
            count("*").alias("days"),
            F.min("price").alias("min_price"),
            avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
            max_by("price", "price_date").alias("last_price"),
            F.max("price_date").alias("last_date"),
        )
    )


def compute_weekly_price_changes(history: DataFrame) -> DataFrame:
    """Return `aggregate_weekly_prices` with the change in closing price; null if the previous week has no price."""
    change = col("last_price") - previous_week_value("last_price", "prd_id")
    return (
        aggregate_weekly_prices(history)
        .drop("last_date")
        .withColumn("price_change", change)
    )


def join_price_as_of(df: DataFrame, date_col: str, history: DataFrame) -> DataFrame:
    """Add the product's latest daily `price` and `price_date` on or before each row's `date_col`; null if none.

    `df` must have one row per product and day. This as-of join uses a union and a forward fill, because a range join
    would pair every row with all earlier prices.
    """
    prices = day_prices(history).select(
        "prd_id",
        col("price_date").alias(date_col),
        struct("price", "price_date").alias("_quote"),
    )
    is_input_row = col("_quote").isNull()
    as_of_window = (
        Window.partitionBy("prd_id")
        .orderBy(date_col, is_input_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.unionByName(prices, allowMissingColumns=True)
        .withColumn("_in_force", last("_quote", ignorenulls=True).over(as_of_window))
        .filter(is_input_row)
        .select(*df.columns, "_in_force.*")
    )


def find_price_drops(
    history: DataFrame, lookback_days: int = 28, min_drop_percent: int = 10
) -> DataFrame:
    """Return daily prices at least `min_drop_percent` below the minimum of the preceding `lookback_days`."""
    lookback = (
        Window.partitionBy("prd_id")
        .orderBy(unix_date("price_date"))
        .rangeBetween(-lookback_days, -1)
    )
    price = col("price")
    prior_low = col("prior_low")
    # Integer arithmetic keeps the threshold exact, and casting to decimal prevents multiplication overflow.
    is_price_drop = price.cast("decimal(19)") * 100 <= prior_low.cast("decimal(19)") * (
        100 - min_drop_percent
    )
    return (
        day_prices(history)
        .withColumns(
            {
                "prior_low": F.min("price").over(lookback),
                "prior_days": count("*").over(lookback),
            }
        )
        .filter(is_price_drop)
        .withColumn("drop_share", (prior_low - price) / prior_low)
    )


def compute_chained_price_index(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a weekly chained price index (base 100) for each top-level category.

    A week's `ratio` is the geometric mean of the week-over-week price ratios of products priced in both weeks, so
    products entering or leaving the category do not affect the index.
    """
    cumulative_window = Window.partitionBy("ctg_1").orderBy("week_start")
    return (
        aggregate_weekly_prices(history)
        .withColumn(
            "log_ratio",
            ln(col("last_price") / previous_week_value("last_price", "prd_id")),
        )
        .join(get_product_categories(products), "prd_id")
        .groupBy("ctg_1", "week_start")
        .agg(
            count("*").alias("priced"),
            count("log_ratio").alias("matched"),
            coalesce(avg("log_ratio"), lit(0.0)).alias("log_ratio"),
        )
        .withColumns(
            {
                "ratio": exp("log_ratio"),
                "price_index": 100 * exp(F.sum("log_ratio").over(cumulative_window)),
            }
        )
        .drop("log_ratio")
    )


def compute_price_quantiles(
    history: DataFrame, products: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate daily price quantiles per top-level category and week, with a rank error of at most 1/`accuracy`."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return (
        day_prices(history)
        .join(get_product_categories(products), "prd_id")
        .groupBy("ctg_1", week_start("price_date").alias("week_start"))
        .agg(
            count("*").alias("points"),
            percentile_approx("price", list(quantiles.values()), accuracy).alias(
                "bands"
            ),
        )
        .withColumns(
            {name: col("bands")[index] for index, name in enumerate(quantiles)}
        )
        .drop("bands")
    )


@query
def weekly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's weekly min, mean, max and closing price, with the week-over-week change."""
    return compute_weekly_price_changes(read_table(spark, data_dir, "price_history"))


@query
def price_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 28,
    min_drop_percent: int = 10,
) -> DataFrame:
    """Report days when a product's price fell below its recent low (by default, 10% or more below its 28-day low)."""
    return find_price_drops(
        read_table(spark, data_dir, "price_history"), lookback_days, min_drop_percent
    )


@query
def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each top-level category's weekly price index, comparing only products priced in consecutive weeks."""
    return compute_chained_price_index(
        *read_tables(spark, data_dir, "price_history", "products")
    )


@query
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate 10th, 50th and 90th price percentiles per top-level category and week."""
    return compute_price_quantiles(
        *read_tables(spark, data_dir, "price_history", "products")
    )
