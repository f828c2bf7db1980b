"""Change point detection for product prices and store sales: sustained level shifts rather than transient spikes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ln, log1p, when

from shelfspark.analysis.prices import day_prices
from shelfspark.analysis.sales import aggregate_daily_counters
from shelfspark.functions.shop import SERIES_KEY
from shelfspark.operators.segmentation import detect_level_segments
from shelfspark.queries import query
from shelfspark.sources.inputs import read_tables


def build_log_series(history: DataFrame, readings: DataFrame) -> DataFrame:
    """Return a log-transformed `value` per `measure`, series and `day`, so that changes are measured in relative terms.

    Prices are recorded at the product level, so their `url` and `option_name` are empty.
    """
    prices = day_prices(history).select(
        lit("price"), "prd_id", lit(""), lit(""), "price_date", ln("price")
    )
    daily_counters = aggregate_daily_counters(readings).dropna(subset="sales_3days")
    sales = daily_counters.select(
        lit("sales"), *SERIES_KEY, "crawling_date", log1p("sales_3days")
    )
    return prices.union(sales).toDF("measure", *SERIES_KEY, "day", "value")


@query
def lasting_level_changes(
    spark: SparkSession,
    data_dir: str,
    price_penalty: float = 0.02,
    sales_penalty: float = 1.0,
    min_points: int = 3,
) -> DataFrame:
    """Split each price and sales series into constant-level segments; a higher penalty requires a stronger shift."""
    points = build_log_series(
        *read_tables(spark, data_dir, "price_history", "sales_counters")
    )
    penalty = when(col("measure") == "price", price_penalty).otherwise(sales_penalty)
    return detect_level_segments(points, ["measure", *SERIES_KEY], penalty, min_points)
