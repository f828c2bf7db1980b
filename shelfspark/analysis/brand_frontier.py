"""Pareto frontier of brands: an unweighted comparison on wish-list hearts, reviews, rating and units sold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    when,
)

from shelfspark.analysis.brands import compute_brand_metrics
from shelfspark.functions.text import is_blank
from shelfspark.operators.skyline import with_skyline
from shelfspark.queries import query
from shelfspark.sources.inputs import read_tables

ALL_CATEGORIES = ""


def compute_market_metrics(
    products: DataFrame, reviews: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute brand metrics per `market`: the whole shop and each top-level category."""
    markets = array_compact(
        array(lit(ALL_CATEGORIES), when(~is_blank("ctg_1"), col("ctg_1")))
    )
    return compute_brand_metrics(
        products.withColumn("market", explode(markets)), reviews, readings, ["market"]
    )


def flag_pareto_optimal(metrics: DataFrame) -> DataFrame:
    """Flag the Pareto-optimal brands in the output of `compute_market_metrics` as `is_unbeaten`.

    For a dominated brand, `beaten_by` is the first Pareto-optimal brand that dominates it. Ratings are compared at nine
    decimal places so that floating-point summation order cannot affect dominance. Null ratings rank lowest.
    """
    scaled_rating = coalesce(col("avg_rate").cast("decimal(12,9)") * 10**9, lit(-1))
    dimensions = [col("hearts"), col("reviews"), scaled_rating, col("units")]
    skyline_df = with_skyline(metrics, ["market"], "brand_key", dimensions)
    return skyline_df.select(
        *metrics.columns, col("beaten_by").isNull().alias("is_unbeaten"), "beaten_by"
    )


@query
def unbeaten_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Pareto-optimal brands overall and per top-level category, and a dominating brand for each of the rest."""
    tables = read_tables(spark, data_dir, "products", "reviews", "sales_counters")
    return flag_pareto_optimal(compute_market_metrics(*tables).drop("products"))
