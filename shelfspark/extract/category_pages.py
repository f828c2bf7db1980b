"""Extract product cards, pagination and tabs from category pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    lit,
    nullif,
    size,
    transform,
)

from shelfspark.extract.pages import parse_pages
from shelfspark.functions.markup import Selector, Tag, first, first_text, last
from shelfspark.functions.text import amount, remove_substring
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table

# The shop's labels for the current page number and the price comparison tab.
CURRENT_PAGE_LABEL = "현재 페이지"
COMPARISON_TAB_LABEL = "가격비교"

# The detail crawl of a category stops when it reaches this page.
MAX_CATEGORY_PAGES = 22

PAGER_TAG = Tag("div", token="pager")
CARD_TAG = Tag("li", token="card")
CATEGORY_PAGE_SELECTORS = {
    "tabs": Selector(Tag("ul", token="sets"), Tag("li")),
    "cards": Selector(
        CARD_TAG,
        text=False,
        title=Selector(Tag("a", token="card-title"), text=False, attribute="href"),
    ),
    "page_links": Selector(PAGER_TAG, Tag("a")),
    "current": Selector(PAGER_TAG, Tag("span", token="now")),
}


def parse_category_pages(
    pages: DataFrame, page_bound: int = MAX_CATEGORY_PAGES
) -> DataFrame:
    """Return one row per category page, with its product card `links` and pagination details."""
    is_comparison = transform(
        "page.tabs", lambda tab: tab["text"].contains(COMPARISON_TAB_LABEL)
    )
    summary = parse_pages(pages, CATEGORY_PAGE_SELECTORS, "category").select(
        "page_id",
        "url",
        "fetched_at",
        size("page.cards").alias("cards"),
        array_compact(
            transform("page.cards", lambda card: first(card["title"])["value"])
        ).alias("links"),
        amount(remove_substring(first_text("page.current"), CURRENT_PAGE_LABEL)).alias(
            "current_page"
        ),
        amount(last("page.page_links")["text"]).alias("max_page"),
        nullif(array_position(is_comparison, True), lit(0))
        .cast("int")
        .alias("compare_tab"),
    )
    return summary.withColumn(
        "in_bound", coalesce(col("current_page") < page_bound, lit(False))
    )


@query
def category_page_summary(
    spark: SparkSession, data_dir: str, page_bound: int = MAX_CATEGORY_PAGES
) -> DataFrame:
    """Return each category page's card count, current and last page numbers, and price comparison tab position."""
    return parse_category_pages(
        read_table(spark, data_dir, "shop_pages"), page_bound
    ).select(
        "page_id",
        "cards",
        size("links").alias("linked_cards"),
        "current_page",
        "max_page",
        "compare_tab",
        "in_bound",
    )
