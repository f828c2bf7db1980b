"""Allocate a weekly page request budget across work list items to maximise the freshness of listed products.

An item with change rate r that is crawled f times a week is fresh for a fraction f / (f + r) of the time. See
Azar et al., "Tractable Near-Optimal Policies for Crawling" (2018). At the optimum, the marginal gain per request is
equal across all crawled items, so a single multiplier determines every frequency.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
)

from shelfspark.analysis.listings import compute_rank_changes
from shelfspark.crawl.work_list import latest_totals, pages_needed
from shelfspark.extract.listings import ITEM_KEY, PAGE_LIMIT, PAGE_SIZE
from shelfspark.queries import query
from shelfspark.scratch import checkpoint_with_metrics, write_table
from shelfspark.sources.inputs import read_tables


def estimate_crawl_demand(work_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Estimate each item's product count (`listed`), `pages` per crawl and weekly `change_rate`.

    The rate is the fraction of products that entered or left week over week, Laplace-smoothed towards 0.5 for
    small samples. An item with no valid response is assumed to have one full page.
    """
    change_count = count_if(col("movement").isin("entered", "left"))
    rates = (
        compute_rank_changes(responses)
        .groupBy(*ITEM_KEY)
        .agg(((change_count + 1) / (count("*") + 2)).alias("change_rate"))
    )
    product_count = least(
        coalesce("total", lit(PAGE_SIZE)), lit(PAGE_SIZE * PAGE_LIMIT)
    )
    page_count = greatest(pages_needed(product_count), lit(1))
    item_stats = work_list.join(latest_totals(responses), ITEM_KEY, "left").join(
        rates, ITEM_KEY, "left"
    )
    return item_stats.fillna({"change_rate": 0.5}).select(
        *ITEM_KEY,
        product_count.alias("listed"),
        page_count.alias("pages"),
        "change_rate",
    )


def _frequency_slope() -> Column:
    """Return the slope of an item's crawl frequency with respect to the multiplier, where the frequency is positive."""
    return sqrt(col("listed") * col("change_rate") / col("pages"))


def solve_budget_multiplier(demands: DataFrame, budget: float) -> float:
    """Solve for the multiplier at which the total request count equals the budget.

    The request count is convex and piecewise linear in the multiplier, so Newton's method converges from above in
    finitely many steps. Each iteration runs one aggregation: it allocates the budget across the active items, and
    those without a positive allocation are dropped from the active set.
    """
    multiplier = math.inf
    previous_count = None
    pages = col("pages")
    rate = col("change_rate")
    while budget > 0:
        active_items = demands.filter(
            (col("listed") > 0) & (_frequency_slope() * multiplier > rate)
        )
        active_count, slope, offset = active_items.agg(
            count("*"), F.sum(pages * _frequency_slope()), F.sum(pages * rate)
        ).first()
        if active_count in (0, previous_count):
            break
        multiplier = min(multiplier, (budget + offset) / slope)
        previous_count = active_count
    return multiplier if previous_count else 0.0


def allocate_crawl_budget(demands: DataFrame, budget: float | None = None) -> DataFrame:
    """Add the optimal `crawls_per_week` to `estimate_crawl_demand` output. `budget` defaults to half a full crawl."""
    if budget is not None and not 0 <= budget < math.inf:
        raise ValueError(f"budget must be a number of requests, not {budget}")
    demands, (total_pages,) = checkpoint_with_metrics(demands, F.sum("pages"))
    multiplier = solve_budget_multiplier(
        demands, (total_pages or 0) / 2 if budget is None else budget
    )
    frequency = greatest(_frequency_slope() * multiplier - col("change_rate"), lit(0.0))
    return demands.withColumn("crawls_per_week", frequency)


@query
def recrawl_budget_plan(
    spark: SparkSession,
    data_dir: str,
    budget: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each item's weekly crawl frequency, based on its change rate and a page request `budget`."""
    demands = estimate_crawl_demand(
        *read_tables(spark, data_dir, "work_list", "listing_responses")
    )
    return write_table(
        allocate_crawl_budget(demands, budget), "recrawl_plan", output_dir
    )
