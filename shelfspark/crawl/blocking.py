"""Detect episodes in which the shop blocked the crawler, and the listing pages lost during them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from shelfspark.crawl.fetch_health import judged_responses
from shelfspark.extract.listings import PAGE_KEY, MAX_ATTEMPTS
from shelfspark.functions.dates import from_epoch_millis, micros_between
from shelfspark.operators.intervals import overlap_join, sessionize
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_table

EPISODE_GAP_SECONDS = 300

_MICROS_PER_SECOND = 1_000_000
# Episodes are more than one gap apart, so a join bucket holds at most roughly this many episodes.
_GAPS_PER_BUCKET = 16


def find_failed_pages(attempts: DataFrame, try_limit: int = MAX_ATTEMPTS) -> DataFrame:
    """Return pages with no successful response within `try_limit`, with their `first` and `last` attempt times."""
    is_success = (col("verdict") == "ok") & (col("attempt") <= try_limit)
    time_bounds = [F.min("time").alias("first"), F.max("time").alias("last")]
    return (
        attempts.groupBy(*PAGE_KEY)
        .agg(*time_bounds, (~bool_or(is_success)).alias("is_lost"))
        .filter("is_lost")
    )


def find_blocking_episodes(
    responses: DataFrame,
    gap_seconds: float = EPISODE_GAP_SECONDS,
    try_limit: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Sessionize each product set's blocked responses into episodes, with at most `gap_seconds` between start times.

    Each episode counts its `blocked` responses, their `categories`, and all `responses` started during it.
    `pages_lost` counts the failed pages whose interval from first to last attempt overlaps the episode.
    """
    epoch_micros = micros_between(from_epoch_millis(lit(0)), col("started_at")).alias(
        "time"
    )
    attempts = checkpoint(
        judged_responses(responses).select(
            *PAGE_KEY, "attempt", "verdict", "started_at", epoch_micros
        )
    )
    gap_micros = round(gap_seconds * _MICROS_PER_SECOND)
    is_blocked = col("verdict") == "blocked"
    episodes = sessionize(
        attempts.filter(is_blocked), ["product_set"], "time", gap_micros
    )
    point_intervals = attempts.withColumns({"first": col("time"), "last": col("time")})
    intervals = point_intervals.unionByName(
        find_failed_pages(attempts, try_limit), allowMissingColumns=True
    )
    return (
        overlap_join(
            intervals,
            episodes,
            ["product_set"],
            max(gap_micros, _MICROS_PER_SECOND) * _GAPS_PER_BUCKET,
        )
        .groupBy("product_set", "start")
        .agg(
            F.min("started_at").alias("episode_start"),
            F.max("started_at").alias("episode_end"),
            count_if(is_blocked).alias("blocked"),
            count_distinct(when(is_blocked, col("ctg_id"))).alias("categories"),
            count("started_at").alias("responses"),
            count_if("is_lost").alias("pages_lost"),
        )
        .drop("start")
    )


@query
def blocking_episodes(
    spark: SparkSession, data_dir: str, gap_seconds: float = EPISODE_GAP_SECONDS
) -> DataFrame:
    """Group blocked listing responses into episodes, with each episode's time range and number of lost pages."""
    return find_blocking_episodes(
        read_table(spark, data_dir, "listing_responses"), gap_seconds
    )
