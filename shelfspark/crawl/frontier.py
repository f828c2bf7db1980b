"""Build the crawl frontiers: the category, product and review pages that still need to be fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    when,
)

from shelfspark.crawl.menu import extract_menu_leaves
from shelfspark.extract.category_pages import (
    MAX_CATEGORY_PAGES,
    PAGER_TAG,
    parse_category_pages,
)
from shelfspark.extract.pages import parse_pages
from shelfspark.extract.product_pages import (
    REQUIRED_PRODUCT_SELECTORS,
    product_rejection_reason,
)
from shelfspark.functions.markup import Selector, Tag, first
from shelfspark.functions.text import regexp_extract_or_null, is_blank
from shelfspark.operators.merge import last_per_key
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table, read_tables

REVIEW_PAGER_SELECTORS = {
    "links": Selector(PAGER_TAG, Tag("a"), text=False, attribute="data-go"),
    "current": Selector(
        PAGER_TAG, Tag("a", token="now"), text=False, attribute="data-go"
    ),
}

# Matches a pager link such as 'talk.leaf,n:3': a prefix ending two characters after the first comma, then a page number.
_PAGER_LINK_PATTERN = r"(?s)\A([^,]*,..)([0-9]{1,9})\z"


def build_category_frontier(
    pages: DataFrame, menu_nodes: DataFrame, page_bound: int = MAX_CATEGORY_PAGES
) -> DataFrame:
    """Return the last page, non-empty captured page count and next page for each category in the menu or captures."""
    current_page = col("current_page")
    captures = parse_category_pages(pages).select(
        regexp_replace("url", r"&page=[0-9]+\z", "").alias("category_url"),
        greatest(current_page, "max_page").alias("highest"),
        when(
            (col("cards") > 0) & current_page.between(1, page_bound - 1),
            current_page.cast("int"),
        ).alias("seen"),
    )
    menu_urls = (
        extract_menu_leaves(menu_nodes)
        .filter(~is_blank("url"))
        .select(col("url").alias("category_url"))
    )
    last_page = least(greatest(F.max("highest"), lit(1)), lit(page_bound - 1)).cast(
        "int"
    )
    next_page = array_min(array_except(sequence(lit(1), "last_page"), "seen"))
    state = (
        when(next_page.isNull(), "complete")
        .when(size("seen") == 0, "not_started")
        .otherwise("partial")
    )
    return (
        captures.unionByName(menu_urls, allowMissingColumns=True)
        .groupBy("category_url")
        .agg(last_page.alias("last_page"), collect_set("seen").alias("seen"))
        .select(
            "category_url",
            "last_page",
            size("seen").alias("pages_seen"),
            next_page.alias("next_page"),
            concat("category_url", lit("&page="), next_page.cast("string")).alias(
                "next_url"
            ),
            state.alias("state"),
        )
    )


def build_detail_frontier(
    pages: DataFrame, products: DataFrame, page_bound: int = MAX_CATEGORY_PAGES
) -> DataFrame:
    """Return one row per product URL on the category pages, with `needs_fetch` set unless captured since last seen."""
    discovered_urls = (
        parse_category_pages(pages, page_bound)
        .filter("in_bound")
        .withColumn("url", explode("links"))
        .groupBy("url")
        .agg(
            count("*").alias("sightings"),
            F.min("current_page").alias("best_page"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    stored_ids = products.groupBy("url").agg(F.min("prd_id").alias("stored_id"))
    valid_pages = parse_pages(pages, REQUIRED_PRODUCT_SELECTORS, "product").filter(
        product_rejection_reason().isNull()
    )
    latest_captures = valid_pages.groupBy("url").agg(
        F.max("fetched_at").alias("last_captured")
    )
    return (
        discovered_urls.join(stored_ids, "url", "left")
        .join(latest_captures, "url", "left")
        .withColumn(
            "needs_fetch", coalesce(col("last_captured") < col("last_seen"), lit(True))
        )
    )


def build_review_frontier(pages: DataFrame) -> DataFrame:
    """Return the highest review page captured per product URL and day, and whether it links to a next page."""
    current_link = first("page.current")["value"]
    next_link = concat(
        regexp_extract_or_null(current_link, _PAGER_LINK_PATTERN, 1),
        (col("last_page") + 1).cast("string"),
    )
    captures = (
        parse_pages(pages, REVIEW_PAGER_SELECTORS, "review")
        .withColumn(
            "last_page",
            regexp_extract_or_null(current_link, _PAGER_LINK_PATTERN, 2).cast("bigint"),
        )
        .filter(col("last_page").isNotNull())
        .withColumns(
            {"next_attr": next_link, "crawling_date": col("fetched_at").cast("date")}
        )
        .withColumn(
            "has_next",
            exists(
                "page.links", lambda link: link["value"].eqNullSafe(col("next_attr"))
            ),
        )
        .select(
            "url",
            "crawling_date",
            "fetched_at",
            "page_id",
            "last_page",
            "next_attr",
            "has_next",
        )
    )
    return last_per_key(
        captures,
        ["url", "crawling_date"],
        ["last_page", "fetched_at", "page_id"],
        count_distinct("last_page").alias("pages_seen"),
    ).select("url", "crawling_date", "pages_seen", "last_page", "next_attr", "has_next")


@query
def category_fetch_frontier(
    spark: SparkSession, data_dir: str, page_bound: int = MAX_CATEGORY_PAGES
) -> DataFrame:
    """Return the next page to fetch for each category, below `page_bound`."""
    return build_category_frontier(
        *read_tables(spark, data_dir, "shop_pages", "menu_nodes"), page_bound
    )


@query
def detail_fetch_frontier(
    spark: SparkSession, data_dir: str, page_bound: int = MAX_CATEGORY_PAGES
) -> DataFrame:
    """Return the product URLs found on category pages, flagging those whose detail page needs to be fetched."""
    return build_detail_frontier(
        *read_tables(spark, data_dir, "shop_pages", "products"), page_bound
    )


@query
def review_fetch_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last review page reached per product and day, and the pager link to resume from."""
    return build_review_frontier(read_table(spark, data_dir, "shop_pages"))
