"""Impute missing values in products, prices and sales counters. Every imputed value is flagged."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfspark.analysis.prices import aggregate_weekly_prices
from shelfspark.analysis.sales import aggregate_weekly_counters
from shelfspark.functions.dates import week_start, weeks_between
from shelfspark.functions.shop import SERIES_KEY, positive_or_null, rating
from shelfspark.operators.joins import lookup
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, write_table
from shelfspark.sources.inputs import read_table
from shelfspark.sources.schemas import CATEGORY_PATH


def fill_product_fields(products: DataFrame) -> DataFrame:
    """Impute missing prices and ratings with the category path mean, falling back to the top-level category mean."""
    fields = {"price": positive_or_null("price").cast("double"), "rate": rating("rate")}
    # A struct join key makes the comparison of category levels null-safe.
    cleaned_df = products.withColumns(
        {"path": struct(*CATEGORY_PATH), **fields}
    ).select("prd_id", "path", *fields)
    agg_exprs = [
        struct(F.sum(field).alias("sum"), F.count(field).alias("count")).alias(field)
        for field in fields
    ]
    ctg_1_window = Window.partitionBy("path.ctg_1")

    def category_mean(field: str) -> Column:
        total = col(field)["sum"]
        count = col(field)["count"]
        return coalesce(
            try_divide(total, count),
            try_divide(
                F.sum(total).over(ctg_1_window), F.sum(count).over(ctg_1_window)
            ),
        )

    # Aggregate first so the window processes one row per category instead of one per product.
    means = (
        cleaned_df.groupBy("path")
        .agg(*agg_exprs)
        .select(
            "path", *[category_mean(field).alias(f"mean_{field}") for field in fields]
        )
    )
    output_cols = []
    for field in fields:
        is_imputed = col(field).isNull() & col(f"mean_{field}").isNotNull()
        output_cols += [
            coalesce(field, f"mean_{field}").alias(field),
            is_imputed.alias(f"{field}_imputed"),
        ]
    return lookup(cleaned_df, checkpoint(means), ["path"]).select(
        "prd_id", *output_cols
    )


def forward_fill_daily_prices(history: DataFrame) -> DataFrame:
    """Forward-fill daily prices from each product's first valid price to its last recorded date.

    Each price is exploded over the days until the next one, which avoids joining a calendar table.
    """
    product_window = Window.partitionBy("prd_id")
    valid_until = coalesce(
        date_sub(lead("price_date").over(product_window.orderBy("price_date")), 1),
        "last_date",
    )
    return (
        history.groupBy("prd_id", "price_date")
        .agg(F.min(positive_or_null("lowest_price")).alias("price"))
        .withColumn("last_date", F.max("price_date").over(product_window))
        .filter(col("price").isNotNull())
        .withColumn("max_age", datediff(valid_until, "price_date"))
        .withColumn("age_days", explode(sequence(lit(0), "max_age")))
        .select(
            "prd_id",
            date_add("price_date", "age_days").alias("price_date"),
            "price",
            (col("age_days") > 0).alias("is_imputed"),
            "age_days",
        )
    )


def forward_fill_weekly_prices(history: DataFrame) -> DataFrame:
    """Forward-fill weekly closing prices from each product's first week to the latest week in the table."""
    latest_week = (
        history.filter(col("lowest_price") > 0)
        .agg(week_start(F.max("price_date")))
        .scalar()
    )
    next_week = lead("week_start").over(
        Window.partitionBy("prd_id").orderBy("week_start")
    )
    return (
        aggregate_weekly_prices(history)
        .withColumn("valid_until", date_sub(next_week, 7))
        .withColumn(
            "max_age", weeks_between("week_start", coalesce("valid_until", latest_week))
        )
        .withColumn("age", explode(sequence(lit(0), "max_age")))
        .select(
            "prd_id",
            date_add("week_start", col("age") * 7).alias("week_start"),
            col("last_price").alias("price"),
            col("last_date").alias("observed_on"),
            (col("age") > 0).alias("is_filled"),
        )
    )


def interpolate_counters(readings: DataFrame) -> DataFrame:
    """Linearly interpolate the counter for every missing week between a series' first and last reading.

    Growth across a counter reset is unknown, so those weeks stay null.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    age = col("age")
    growth = col("growth")
    weeks = col("weeks")
    origin = (
        when(age == 0, "observed")
        .when(growth >= 0, "interpolated")
        .otherwise("reset_gap")
    )
    increment = when(age == 0, 0.0).when(
        growth >= 0, growth.cast("double") * age / weeks
    )
    gap_cols = {
        "growth": lead("counter").over(series_window) - col("counter"),
        "weeks": weeks_between("week_start", lead("week_start").over(series_window)),
    }
    return (
        aggregate_weekly_counters(readings)
        .withColumns(gap_cols)
        .withColumn("age", explode(sequence(lit(0), coalesce(weeks - 1, lit(0)))))
        .select(
            *SERIES_KEY,
            date_add("week_start", age * 7).alias("week_start"),
            (col("counter") + increment).alias("counter"),
            origin.alias("origin"),
        )
    )


@query
def impute_product_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's price and rating, imputing missing values with the category mean."""
    return write_table(
        fill_product_fields(read_table(spark, data_dir, "products")),
        "filled_products",
        output_dir,
    )


@query
def impute_prices_forward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each product's price history as a forward-filled daily series."""
    return write_table(
        forward_fill_daily_prices(read_table(spark, data_dir, "price_history")),
        "daily_prices",
        output_dir,
    )


@query
def weekly_price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each product's weekly closing price up to the latest week, so that weeks can be compared."""
    return forward_fill_weekly_prices(read_table(spark, data_dir, "price_history"))


@query
def impute_sales_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate sales counters for weeks with no reading, except across counter resets."""
    return interpolate_counters(read_table(spark, data_dir, "sales_counters"))
