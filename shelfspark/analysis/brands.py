"""Brand analytics: composite scores, rating trends and distinct reviewer counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    lit,
    split,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from shelfspark.analysis.catalog import get_product_brands
from shelfspark.analysis.sales import compute_counter_deltas, compute_weekly_units
from shelfspark.functions.dates import previous_week_value, week_start
from shelfspark.functions.shop import brand_key, has_known_date, rating
from shelfspark.functions.text import is_blank
from shelfspark.operators.joins import lookup
from shelfspark.operators.ranking import value_ranks
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, write_table
from shelfspark.sources.inputs import read_tables

EQUAL_WEIGHTS = {"hearts": 0.25, "reviews": 0.25, "avg_rate": 0.25, "units": 0.25}


def compute_brand_metrics(
    products: DataFrame,
    reviews: DataFrame,
    readings: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate product count, wish-list hearts, review count, mean rating and units sold by brand and `group_cols`.

    Reviews and sales are pre-aggregated to one row per product, so popular products do not skew the joins.
    """
    review_stats = reviews.groupBy("prd_id").agg(
        count("*").alias("reviews"),
        F.sum(rating()).alias("stars"),
        count(rating()).alias("rated"),
    )
    units_sold = (
        compute_counter_deltas(readings)
        .groupBy("prd_id")
        .agg(F.sum("units").alias("units"))
    )
    return (
        products.filter(~is_blank("brand"))
        .join(review_stats, "prd_id", "left")
        .join(units_sold, "prd_id", "left")
        .fillna(0, ["heart", "reviews", "units"])
        .groupBy(*group_cols, brand_key().alias("brand_key"))
        .agg(
            count("*").alias("products"),
            F.sum("heart").alias("hearts"),
            F.sum("reviews").alias("reviews"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rate"),
            F.sum("units").alias("units"),
        )
    )


def _round_for_ranking(name: str) -> Column:
    """Round to 12 decimals so that summation order cannot break ties. Nulls become 0 and rank below any rating."""
    return coalesce(name, lit(0)).cast("decimal(32,12)").alias(name)


def _add_weighted_score(
    metrics: DataFrame, weights: Mapping[str, float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `score`, the weighted sum of a brand's percent ranks within its `group_cols` group."""
    key_cols = [*group_cols, "brand_key"]
    if not weights or not set(weights) <= set(metrics.columns) - set(key_cols):
        raise ValueError(
            f"weights must name measures of a brand, not {sorted(weights)}"
        )
    long_df = metrics.select(*key_cols, *map(_round_for_ranking, weights)).unpivot(
        key_cols, list(weights), "measure", "value"
    )
    ranks = checkpoint(value_ranks(long_df, [*group_cols, "measure"], "value"))
    weight_col = coalesce(
        *[
            when(col("measure") == name, float(weight))
            for name, weight in weights.items()
        ]
    )
    score = F.sum(weight_col * col("below")) / greatest(F.max("group_size") - 1, lit(1))
    scores = (
        lookup(long_df, ranks, [*group_cols, "measure", "value"])
        .groupBy(*key_cols)
        .agg(score.alias("score"))
    )
    return metrics.join(scores, key_cols)


def score_brands(
    metrics: DataFrame, weights: Mapping[str, float] = EQUAL_WEIGHTS
) -> DataFrame:
    """Add `unit_share` and `score` (the weighted sum of percent ranks) to the output of `compute_brand_metrics`."""
    metrics, (total_units,) = checkpoint_with_metrics(metrics, F.sum("units"))
    return _add_weighted_score(
        metrics.withColumn("unit_share", try_divide("units", lit(total_units or 0))),
        weights,
    )


def compute_weekly_brand_metrics(
    products: DataFrame, reviews: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute every brand's hearts, reviews, mean rating and units for each week in which any brand has activity."""
    review_stats = (
        reviews.filter(has_known_date())
        .groupBy("prd_id", week_start("review_date").alias("week_start"))
        .agg(
            count("*").alias("reviews"),
            F.sum(rating()).alias("stars"),
            count(rating()).alias("rated"),
        )
    )
    weekly_activity, (weeks_csv,) = checkpoint_with_metrics(
        review_stats.unionByName(
            compute_weekly_units(readings).dropna(subset="units"),
            allowMissingColumns=True,
        )
        .join(get_product_brands(products), "prd_id")
        .groupBy("week_start", "brand_key")
        .agg(
            F.sum("reviews").alias("reviews"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rate"),
            F.sum("units").alias("units"),
        ),
        array_join(collect_set(col("week_start").cast("string")), ","),
    )
    # The number of distinct weeks is bounded by the date range, so they can be inlined as a literal.
    exploded_weeks = explode(
        array_remove(split(lit(weeks_csv), ","), "").cast("array<date>")
    )
    return (
        products.filter(~is_blank("brand"))
        .groupBy(brand_key().alias("brand_key"))
        .agg(F.sum("heart").alias("hearts"))
        .withColumn("week_start", exploded_weeks)
        .join(weekly_activity, ["week_start", "brand_key"], "left")
        .fillna(0, ["hearts", "reviews", "units"])
    )


def rank_brands_by_week(
    metrics: DataFrame, weights: Mapping[str, float] = EQUAL_WEIGHTS
) -> DataFrame:
    """Add the current and previous week's `score` and rank (`place`) to `compute_weekly_brand_metrics` output."""
    scored = _add_weighted_score(checkpoint(metrics), weights, ["week_start"])
    scored = checkpoint(scored.withColumn("level", _round_for_ranking("score")))
    num_higher = col("group_size") - col("below") - col("ties")
    ranks = value_ranks(scored, ["week_start"], "level").withColumn(
        "place", (num_higher + 1).cast("int")
    )
    ranked = lookup(scored, checkpoint(ranks), ["week_start", "level"]).select(
        *metrics.columns, "score", "place"
    )
    return ranked.withColumns(
        {
            f"{name}_before": previous_week_value(name, "brand_key")
            for name in ("score", "place")
        }
    )


def compute_rating_trends(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute rated review count, mean rating and low-rating share per brand and week.

    The count and mean are also computed over a trailing four-week window.
    """
    four_week_window = (
        Window.partitionBy("brand_key")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return (
        reviews.filter(has_known_date() & rating().isNotNull())
        .groupBy("prd_id", week_start("review_date").alias("week_start"))
        .agg(
            count("*").alias("reviews"),
            F.sum(rating()).alias("stars"),
            count_if(rating() <= 2).alias("low"),
        )
        .join(get_product_brands(products), "prd_id")
        .groupBy("brand_key", "week_start")
        .agg(*[F.sum(name).alias(name) for name in ("reviews", "stars", "low")])
        .select(
            "brand_key",
            "week_start",
            "reviews",
            (col("stars") / col("reviews")).alias("avg_rate"),
            (col("low") / col("reviews")).alias("low_share"),
            F.sum("reviews").over(four_week_window).alias("reviews_4w"),
            (
                F.sum("stars").over(four_week_window)
                / F.sum("reviews").over(four_week_window)
            ).alias("avg_rate_4w"),
        )
    )


def build_monthly_user_sketches(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the review count and a mergeable `sketch` of reviewer ids per brand and month.

    A theta sketch is exact up to 4,096 users, has a standard error of 1.6% above that, and is insensitive to input
    order and duplicates.
    """
    month = format_string("%04d-%02d", year("review_date"), F.month("review_date"))
    return (
        reviews.filter(has_known_date() & ~is_blank("user_id"))
        .select("prd_id", "user_id", trunc("review_date", "month").alias("review_date"))
        .transform(lookup, get_product_brands(products), ["prd_id"])
        .groupBy("brand_key", "review_date")
        .agg(count("*").alias("reviews"), theta_sketch_agg("user_id").alias("sketch"))
        .select("brand_key", month.alias("period"), "reviews", "sketch")
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate each brand's distinct users per month and overall (period 'all') from `build_monthly_user_sketches`."""
    overall = sketches.groupBy("brand_key").agg(
        lit("all").alias("period"),
        F.sum("reviews").alias("reviews"),
        theta_union_agg("sketch").alias("sketch"),
    )
    return (
        sketches.unionByName(overall)
        .withColumn("reviewers", theta_sketch_estimate("sketch"))
        .drop("sketch")
    )


@query
def brand_evaluation(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each brand's score, based on its ranks in wish-list hearts, reviews, rating and units sold."""
    metrics = compute_brand_metrics(
        *read_tables(spark, data_dir, "products", "reviews", "sales_counters")
    )
    return write_table(score_brands(metrics, weights), "brand_scores", output_dir)


@query
def weekly_brand_evaluation(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each brand's weekly score and rank, for tracking week-over-week changes."""
    metrics = compute_weekly_brand_metrics(
        *read_tables(spark, data_dir, "products", "reviews", "sales_counters")
    )
    return write_table(
        rank_brands_by_week(metrics, weights), "weekly_brand_scores", output_dir
    )


@query
def brand_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's weekly review volume and rating, with a trailing four-week rating."""
    return compute_rating_trends(*read_tables(spark, data_dir, "reviews", "products"))


@query
def approx_brand_reviewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly reviewer sketches per brand, and estimate distinct reviewers per month and overall."""
    sketches = build_monthly_user_sketches(
        *read_tables(spark, data_dir, "reviews", "products")
    )
    return estimate_distinct_users(
        write_table(sketches, "brand_user_sketches", output_dir)
    )
