"""Estimate daily units sold from sales counters that are crawled only about once a week.

Each store shows two counters. The three-day counter covers the crawl date and the two preceding days. The delta of the
cumulative counter covers all days since its previous reading, unless the counter was reset in between.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    sqrt,
    when,
)

from shelfspark.analysis.sales import aggregate_daily_counters
from shelfspark.functions.shop import SERIES_KEY
from shelfspark.operators.smoothing import smooth_totals
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_table

# Penalty on a day-to-day change, relative to a counter measurement error of the same size.
SMOOTHING_PENALTY = 10.0

_RECENT_WINDOW_DAYS = 3


def estimate_daily_sales(
    counters: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    stiffness: float = SMOOTHING_PENALTY,
    spans: DataFrame | None = None,
) -> DataFrame:
    """Estimate daily sales by applying `smooth_totals` to the output of `aggregate_daily_counters`.

    Intervals that contain a counter reset rely on the three-day counters only.
    """
    readings = counters.withColumnRenamed("crawling_date", "last_day")
    series_window = Window.partitionBy(*keys).orderBy("last_day")
    delta_cols = {
        "first_day": date_add(lag("last_day").over(series_window), 1),
        "total": col("sales_6months") - lag("sales_6months").over(series_window),
    }
    deltas = (
        readings.dropna(subset="sales_6months")
        .withColumns(delta_cols)
        .filter(col("total") >= 0)
    )
    recent_totals = readings.withColumnRenamed("sales_3days", "total").dropna(
        subset="total"
    )
    return smooth_totals(
        recent_totals, deltas, keys, _RECENT_WINDOW_DAYS, stiffness, spans
    )


def cross_validate_growth(
    readings: DataFrame, folds: int = 3, stiffness: float = SMOOTHING_PENALTY
) -> DataFrame:
    """Compare each held-out counter delta (`growth`) with its `linear` interpolation and `smoother` estimates.

    Only cumulative readings that lie between two others with no reset are evaluated. A series' readings are assigned
    to `folds` round-robin, and each fold is held out once, so every such reading is tested.
    """
    if folds < 2:
        raise ValueError(
            f"a reading's neighbours must stay, which takes at least two folds, not {folds}"
        )
    day = col("crawling_date")
    counter = col("sales_6months")
    counter_window = Window.partitionBy(*SERIES_KEY, counter.isNull()).orderBy(day)
    prev_day, prev_counter = (
        lag(column).over(counter_window) for column in (day, counter)
    )
    next_day, next_counter = (
        lead(column).over(counter_window) for column in (day, counter)
    )
    validation_cols = {
        "own_fold": when(
            counter.isNotNull(), row_number().over(counter_window) % folds
        ),
        "previous_day": prev_day,
        "growth": when(
            counter.between(prev_counter, next_counter), counter - prev_counter
        ),
        "linear": (next_counter - prev_counter)
        / datediff(next_day, prev_day)
        * datediff(day, prev_day),
    }
    counters = checkpoint(
        aggregate_daily_counters(readings).withColumns(validation_cols)
    )

    fold_keys = [*SERIES_KEY, "fold"]
    fold_df = counters.withColumn("fold", explode(lit(list(range(folds)))))
    span_bounds = [
        date_add("previous_day", 1).alias("first_day"),
        day.alias("last_day"),
    ]
    held_out = counters.dropna(subset="growth").withColumnRenamed("own_fold", "fold")
    spans = held_out.select(*fold_keys, *span_bounds, "growth", "linear")
    estimates = estimate_daily_sales(
        fold_df.filter(~col("fold").eqNullSafe(col("own_fold"))),
        fold_keys,
        stiffness,
        spans,
    )
    renamed_df = estimates.withColumnsRenamed(
        {"last_day": "crawling_date", "estimate": "smoother"}
    )
    return renamed_df.select(
        *SERIES_KEY, "crawling_date", "growth", "linear", "smoother"
    )


@query
def daily_sales_estimates(
    spark: SparkSession, data_dir: str, stiffness: float = SMOOTHING_PENALTY
) -> DataFrame:
    """Estimate each store offer's daily units sold from both of its counters, with the uncertainty for each day."""
    return estimate_daily_sales(
        aggregate_daily_counters(read_table(spark, data_dir, "sales_counters")),
        SERIES_KEY,
        stiffness,
    ).select(
        *SERIES_KEY,
        col("day").alias("sales_date"),
        greatest("estimate", lit(0.0)).alias("units"),
        col("variance").alias("uncertainty"),
        "measurements",
    )


@query
def counter_fill_accuracy(
    spark: SparkSession,
    data_dir: str,
    folds: int = 3,
    stiffness: float = SMOOTHING_PENALTY,
) -> DataFrame:
    """Report the MAE and RMSE of linear interpolation and the smoother on held-out cumulative readings."""
    cv_results = cross_validate_growth(
        read_table(spark, data_dir, "sales_counters"), folds, stiffness
    )
    error = col("filled") - col("growth")
    return (
        cv_results.unpivot("growth", ["linear", "smoother"], "method", "filled")
        .groupBy("method")
        .agg(
            count("*").alias("readings"),
            avg(F.abs(error)).alias("mean_abs_error"),
            sqrt(avg(error * error)).alias("root_mean_square_error"),
        )
    )
