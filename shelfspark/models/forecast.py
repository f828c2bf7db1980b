"""Forecast each store offer's three-day sales one week ahead using exponential smoothing.

A three-day count is noisy, so it is averaged with the growth rate of the cumulative counter, which measures the same
demand over the whole week. The decay factor is selected by backtesting candidates on the weeks before the target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    posexplode,
    when,
)

from shelfspark.functions.dates import week_start
from shelfspark.functions.shop import SERIES_KEY
from shelfspark.operators.merge import last_per_key
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_table

# Candidate decay factors: the weight of a week relative to the next observed week.
DECAYS = (0.5, 0.1, 0.3, 0.7, 0.9)
BACKTEST_WEEKS = 3


def _weekly_demand(readings: DataFrame) -> DataFrame:
    """Compute `demand` per series and week as the mean of the latest `sales_3days` and the counter's three-day rate."""
    weekly_sales = last_per_key(
        readings.withColumn("week_start", week_start("crawling_date")),
        [*SERIES_KEY, "week_start"],
        ["crawling_date", "sales_3days", "sales_6months"],
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("week_start")
    growth = col("sales_6months") - lag("sales_6months").over(series_window)
    rate = when(
        growth >= 0,
        growth
        / datediff("crawling_date", lag("crawling_date").over(series_window))
        * 3,
    )
    return weekly_sales.withColumn(
        "demand", (col("sales_3days") + coalesce(rate, "sales_3days")) / 2
    )


def _exponential_weighted_mean(decay: Column, skip_weeks: int = 0) -> Column:
    """Average a series' demand, excluding its latest `skip_weeks` and weighting each week `decay` times the next."""
    weight = when(col("age") >= skip_weeks, F.pow(decay, col("age")))
    return F.sum(weight * col("demand")) / F.sum(weight)


def _sales_at(age: int) -> Column:
    return F.max(when(col("age") == age, col("sales_3days")))


def _select_best_decay(weekly_sales: DataFrame, decays: Sequence[float]) -> float:
    """Return the decay with the lowest absolute backtest error over the latest known weeks. Ties go to the first."""
    trials = weekly_sales.select(
        "*", posexplode(lit(list(decays))).alias("trial", "decay")
    )
    errors = [
        F.abs(_exponential_weighted_mean(col("decay"), age + 1) - _sales_at(age))
        for age in range(BACKTEST_WEEKS)
    ]
    best = (
        trials.groupBy(*SERIES_KEY, "trial")
        .agg(sum(coalesce(error, lit(0.0)) for error in errors).alias("error"))
        .groupBy("trial")
        .agg(F.round(F.sum("error"), 6).alias("error"))
        .orderBy("error", "trial")
        .first()
    )
    return decays[best.trial if best else 0]


def forecast_sales(readings: DataFrame, decays: Sequence[float] = DECAYS) -> DataFrame:
    """Forecast the latest week from earlier weeks only, returning `forecast`, `last_known` and `actual` per series."""
    valid_readings = readings.filter(col("sales_3days") >= 0)
    target_week = lit(
        valid_readings.agg(week_start(F.max("crawling_date"))).first()[0]
    ).cast("date")
    # The latest week before the target has age 0. The target week has age -1 and is excluded from every forecast.
    age = (
        count_if(col("week_start") < target_week).over(
            Window.partitionBy(*SERIES_KEY).orderBy(desc("week_start"))
        )
        - 1
    )
    weekly_sales = checkpoint(
        _weekly_demand(valid_readings).select(
            *SERIES_KEY, "sales_3days", "demand", age.alias("age")
        )
    )
    return (
        weekly_sales.groupBy(*SERIES_KEY)
        .agg(
            target_week.alias("week_start"),
            _sales_at(0).alias("last_known"),
            _sales_at(-1).alias("actual"),
            _exponential_weighted_mean(
                lit(_select_best_decay(weekly_sales, decays))
            ).alias("forecast"),
        )
        .dropna(subset="last_known")
    )


@query
def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store offer's three-day sales one week ahead, holding out the latest week for evaluation."""
    return forecast_sales(read_table(spark, data_dir, "sales_counters"))
