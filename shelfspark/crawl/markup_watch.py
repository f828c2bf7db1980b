"""Detect changes to the shop's markup by monitoring selector match rates.

A selector that stops matching fails silently: the load jobs store defaults, such as a rating of 0. This report
surfaces the problem on the first day, as a drop in the fraction of pages that the selector matches.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exists,
    inline,
    lit,
    struct,
)

from shelfspark.extract.category_pages import CATEGORY_PAGE_SELECTORS
from shelfspark.extract.offer_pages import OFFERS_PAGE
from shelfspark.extract.pages import (
    BLOCK_PAGE_SELECTORS,
    capture_failure_reason,
    parse_pages,
)
from shelfspark.extract.product_pages import PRODUCT_PAGE_SELECTORS
from shelfspark.extract.review_pages import REVIEW_PAGE
from shelfspark.functions.markup import Selector, found
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table

SELECTORS_BY_KIND = {
    "product": PRODUCT_PAGE_SELECTORS,
    "review": REVIEW_PAGE,
    "offers": OFFERS_PAGE,
    "category": CATEGORY_PAGE_SELECTORS,
}


def _iter_field_paths(selectors: Mapping[str, Selector]) -> Iterator[list[str]]:
    """Recursively yield the field path of each selector and its nested selectors."""
    for name, selector in selectors.items():
        yield [name]
        yield from ([name, *subpath] for subpath in _iter_field_paths(selector.parts))


def _has_match(scope: Column, field_path: Sequence[str]) -> Column:
    name, *subpath = field_path
    return (
        exists(scope[name], lambda match: _has_match(match, subpath))
        if subpath
        else found(scope[name])
    )


def _flag_selector_matches(
    pages: DataFrame, kind: str, selectors: Mapping[str, Selector]
) -> DataFrame:
    loaded_pages = parse_pages(
        pages, {**BLOCK_PAGE_SELECTORS, **selectors}, kind
    ).filter(capture_failure_reason().isNull())
    match_flags = [
        struct(
            lit(".".join(field_path)).alias("field"),
            _has_match(col("page"), field_path).alias("is_found"),
        )
        for field_path in _iter_field_paths(selectors)
        if field_path[0] not in BLOCK_PAGE_SELECTORS
    ]
    return loaded_pages.select(
        "kind",
        col("fetched_at").cast("date").alias("crawling_date"),
        inline(array(*match_flags)),
    )


def compute_daily_match_rates(pages: DataFrame, min_pages: int = 10) -> DataFrame:
    """Compute the match rate (`share`) over successfully loaded pages, per page kind, selector and day.

    Nested selectors are reported as separate fields, such as 'items.story'. `is_suspect` is set when the day has
    at least `min_pages` pages and its match rate is less than half the combined rate of all earlier days.
    """
    selector_key = ["kind", "field"]
    prior_days_window = (
        Window.partitionBy(*selector_key)
        .orderBy("crawling_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_rate_drop = (col("pages") >= min_pages) & (
        col("share") < col("share_before") / 2
    )
    return (
        reduce(
            DataFrame.union,
            [
                _flag_selector_matches(pages, kind, selectors)
                for kind, selectors in SELECTORS_BY_KIND.items()
            ],
        )
        .groupBy(*selector_key, "crawling_date")
        .agg(count("*").alias("pages"), count_if("is_found").alias("matched"))
        .withColumn("share", col("matched") / col("pages"))
        .withColumn(
            "share_before",
            F.sum("matched").over(prior_days_window)
            / F.sum("pages").over(prior_days_window),
        )
        .withColumn("is_suspect", coalesce(has_rate_drop, lit(False)))
    )


@query
def selector_coverage(
    spark: SparkSession, data_dir: str, min_pages: int = 10
) -> DataFrame:
    """Report daily match rates for the load jobs' selectors, flagging drops that suggest a markup change."""
    return compute_daily_match_rates(
        read_table(spark, data_dir, "shop_pages"), min_pages
    )
