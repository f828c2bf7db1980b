"""Build the crawler's daily schedule of page requests within a budget.

`recrawl` assigns fractional frequencies, and rounding them to integer crawl counts can exceed the budget.
Additional crawls of an item have diminishing returns, so crawls are instead selected greedily by marginal gain per
request until the budget is reached. No plan with the same or fewer requests achieves higher freshness.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    conv,
    explode,
    lit,
    sequence,
    sha2,
    substring,
)

from shelfspark.crawl.recrawl import estimate_crawl_demand
from shelfspark.crawl.work_list import listing_url
from shelfspark.extract.listings import ITEM_KEY
from shelfspark.operators.joins import lookup
from shelfspark.operators.ranking import with_running_total
from shelfspark.queries import query
from shelfspark.scratch import checkpoint_with_metrics, write_table
from shelfspark.sources.inputs import read_tables

HORIZON_DAYS = 28

_DAYS_PER_WEEK = 7


def allocate_crawl_counts(
    demands: DataFrame, days: int = HORIZON_DAYS, budget: float | None = None
) -> DataFrame:
    """Select the items from `estimate_crawl_demand` to crawl over `days` days, returning their `pages` and number of
    `crawls` (at most one per day).

    `budget` is the request limit for the whole period and defaults to half a full crawl per week. The unused
    budget is less than the cost of the next crawl, unless every item is already crawled daily.
    """
    if days < 1 or not (budget is None or 0 <= budget < math.inf):
        raise ValueError(
            f"a schedule needs at least one day and a number of requests, not {days} and {budget}"
        )
    demands, (total_pages,) = checkpoint_with_metrics(demands, F.sum("pages"))
    if budget is None:
        budget = (total_pages or 0) * days / (2 * _DAYS_PER_WEEK)
    # With n crawls, an item is fresh for a fraction n / (n + changes) of the time.
    changes = col("change_rate") * days / _DAYS_PER_WEEK
    crawl_no = col("crawl_no")
    marginal_gain = (
        col("listed") * changes / ((crawl_no + changes) * (crawl_no - 1 + changes))
    )
    candidates = demands.filter(col("listed") > 0).withColumn(
        "crawl_no", explode(sequence(lit(1), lit(days)))
    )
    scored_crawls = candidates.select(
        (-marginal_gain / col("pages")).alias("priority"),
        *ITEM_KEY,
        "crawl_no",
        "pages",
    )
    selected_crawls = with_running_total(
        scored_crawls, ["priority", *ITEM_KEY, "crawl_no"], "pages"
    ).filter(col("total") <= budget)
    return selected_crawls.groupBy(*ITEM_KEY, "pages").agg(
        F.max("crawl_no").alias("crawls")
    )


def crawl_days(crawl_counts: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Explode `allocate_crawl_counts` output into one row per crawl, with a 1-based `day_no`.

    The intervals between an item's crawls differ by at most one day, even when the schedule repeats. The first day
    is derived from a hash of the item key, so the expected request count is the same every day.
    """
    digest = sha2(concat_ws(":", *ITEM_KEY), 256)
    phase = conv(substring(digest, 1, 8), 16, 10).cast("bigint") % days
    day = call_function("div", col("earlier") * days + phase, col("crawls")) + 1
    exploded = crawl_counts.withColumn(
        "earlier", explode(sequence(lit(0), col("crawls") - 1))
    )
    return exploded.select(*ITEM_KEY, "pages", day.cast("int").alias("day_no"))


def build_request_schedule(
    work_list: DataFrame,
    responses: DataFrame,
    days: int = HORIZON_DAYS,
    budget: float | None = None,
) -> DataFrame:
    """Return one row per `day_no`, item and `page_no` to fetch. `url` is null if the item is missing a URL parameter."""
    crawls = crawl_days(
        allocate_crawl_counts(
            estimate_crawl_demand(work_list, responses), days, budget
        ),
        days,
    )
    crawls_with_params = lookup(
        crawls, work_list.select(*ITEM_KEY, "ctg_param1", "ctg_param2"), ITEM_KEY
    )
    requests = crawls_with_params.withColumn(
        "page_no", explode(sequence(lit(1), "pages"))
    )
    return requests.select("day_no", *ITEM_KEY, "page_no", listing_url().alias("url"))


@query
def recrawl_schedule(
    spark: SparkSession,
    data_dir: str,
    days: int = HORIZON_DAYS,
    budget: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the listing pages to fetch over the next `days` days within a request `budget`, partitioned by day."""
    requests = build_request_schedule(
        *read_tables(spark, data_dir, "work_list", "listing_responses"), days, budget
    )
    return write_table(
        requests.hint("rebalance", "day_no"), "recrawl_schedule", output_dir, ["day_no"]
    )
