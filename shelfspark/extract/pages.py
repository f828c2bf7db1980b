"""Shared helpers for captured pages: element selection and block page detection."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from shelfspark.functions.markup import Selector, Tag, found, select_elements
from shelfspark.functions.text import is_blank
from shelfspark.operators.sizing import repartition_small_input, with_costly_column
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table

CAPTURE_ORDER_COLUMNS = ["fetched_at", "page_id"]

# Notices that the shop serves instead of the page when it blocks a request.
BLOCK_PAGE_SELECTORS = {
    "block_title": Selector(Tag("div", token="halt-title"), text=False),
    "block_note": Selector(Tag("div", token="halt-note"), text=False),
}

COMMON_SELECTORS = {
    "heading": Selector(Tag("div", token="summary"), Tag("h2"), attribute="href"),
    "review_tab": Selector(
        Tag("a", attribute="data-tab", equals="reviews"), attribute="href"
    ),
    "seller": Selector(Tag("a", prefix="seller-link_"), attribute="href"),
    "price": Selector(Tag(contains="price"), attribute="href"),
    "info": Selector(
        Tag("ul", token="review-list"), Tag("span", token="info"), attribute="href"
    ),
}


def parse_pages(
    pages: DataFrame, selectors: Mapping[str, Selector], kind: str | None = None
) -> DataFrame:
    """Replace `html` with the selector matches (`page`) and an `is_empty` flag, optionally filtering by `kind`."""
    selected_pages = repartition_small_input(
        pages.filter(col("kind") == kind) if kind else pages
    )
    flagged_pages = selected_pages.withColumn("is_empty", is_blank("html"))
    return with_costly_column(
        flagged_pages, "page", select_elements("html", selectors)
    ).drop("html")


def is_block_page() -> Column:
    """Return whether a `page` parsed with `BLOCK_PAGE_SELECTORS` is a block page."""
    return found("page.block_title") | found("page.block_note")


def capture_failure_reason() -> Column:
    """Return 'empty' or 'blocked' for a failed capture, otherwise null."""
    return when(col("is_empty"), "empty").when(is_block_page(), "blocked")


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Keep the extracted rows that have no rejection `reason`."""
    return df.filter(col("reason").isNull())


def explode_selector_matches(
    pages: DataFrame, selectors: Mapping[str, Selector]
) -> DataFrame:
    """Return one row per page, selector name (`field`) and match, with the match's `element_text` and `value`."""

    def build_match_struct(name: str) -> Column:
        text_value_pairs = transform(
            col("page")[name], lambda match: array(match["text"], match["value"])
        )
        return struct(lit(name).alias("field"), text_value_pairs.alias("matches"))

    return (
        parse_pages(pages, selectors)
        .select("page_id", inline(array(*map(build_match_struct, selectors))))
        .select("page_id", "field", posexplode("matches").alias("index", "match"))
        .select(
            "page_id",
            "field",
            (col("index") + 1).alias("match_no"),
            col("match")[0].alias("element_text"),
            col("match")[1].alias("value"),
        )
    )


@query
def page_elements(
    spark: SparkSession,
    data_dir: str,
    selectors: Mapping[str, Selector] = COMMON_SELECTORS,
) -> DataFrame:
    """Return the text and link of every element matched by a named selector, across all page kinds."""
    return explode_selector_matches(
        read_table(spark, data_dir, "shop_pages"), selectors
    ).withColumnRenamed("value", "href")
