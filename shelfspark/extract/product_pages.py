"""Extract product records and options from product pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    split,
    substring_index,
    translate,
    when,
)

from shelfspark.extract.pages import (
    BLOCK_PAGE_SELECTORS,
    capture_failure_reason,
    parse_pages,
    filter_valid_rows,
)
from shelfspark.functions.markup import Selector, Tag, first, first_text, found, last
from shelfspark.functions.text import (
    amount,
    regexp_extract_or_null,
    decimal_number,
    is_blank,
    null_to_empty,
    trim_whitespace,
    remove_substring,
)
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table
from shelfspark.sources.schemas import CATEGORY_PATH

# The shop's labels. Order matters: a fact is classified by the first of these labels that its text contains.
FACT_LABELS = {
    "registered": "등록일",
    "company": "제조사",
    "brand": "브랜드",
    "heart": "찜하기",
}
BRAND_CATALOG_LINK_TEXT = "브랜드 카탈로그"
RATING_LABEL = "평점"
WON_SUFFIX = "원"

# Elements that a valid product page must contain.
REQUIRED_PRODUCT_SELECTORS = {
    "name": Selector(Tag("div", token="summary"), Tag("h2")),
    "price": Selector(Tag("em", token="low-price")),
    "path": Selector(Tag("div", token="crumbs")),
}
PRODUCT_PAGE_SELECTORS = {
    **BLOCK_PAGE_SELECTORS,
    **REQUIRED_PRODUCT_SELECTORS,
    "grade": Selector(Tag("div", token="grade")),
    "facts": Selector(Tag("span", token="fact"), shown=Selector(Tag("em"))),
    "review_tab": Selector(
        Tag("a", attribute="data-tab", equals="reviews"),
        text=False,
        count=Selector(Tag("em")),
    ),
    "options": Selector(
        Tag("div", token="choices"),
        Tag("li"),
        text=False,
        name=Selector(Tag("span", token="opt-name")),
        price=Selector(Tag("span", token="opt-price")),
    ),
}

# Product table columns extracted from a page: all except the ID.
RECORD_COLUMNS = [
    "name",
    "url",
    "crawling_date",
    "registration_date",
    "company",
    "brand",
    "heart",
    "rate",
    "review_cnt",
    "price",
    *CATEGORY_PATH,
]


def _split_category_path() -> Column:
    return split(null_to_empty(first_text("page.path")), ">")


def _classify_fact(fact: Column) -> Column:
    kinds = [
        when(fact["text"].contains(label), kind) for kind, label in FACT_LABELS.items()
    ]
    return when(
        found(fact["shown"]) & (fact["text"] != BRAND_CATALOG_LINK_TEXT),
        coalesce(*kinds),
    )


def _get_fact_value(kind: str) -> Column:
    """Return the value of the page's last fact of the given kind."""
    return first_text(
        last(F.filter("page.facts", lambda fact: _classify_fact(fact) == kind))["shown"]
    )


def _parse_year_month(text: Column) -> Column:
    year_month = regexp_extract_or_null(
        text, r"\A((?!0000)[0-9]{4}\.(?:0[1-9]|1[0-2]))\.\z"
    )
    return translate(year_month, ".", "-").cast("date")


def parse_rating(text: Column) -> Column:
    """Parse the numeric rating from text such as '평점 4.5'."""
    return decimal_number(remove_substring(text, RATING_LABEL))


def product_rejection_reason() -> Column:
    """Return the first validation failure among a `page`'s `REQUIRED_PRODUCT_SELECTORS` fields, or null if valid."""
    return (
        when(size(_split_category_path()) < len(CATEGORY_PATH), "short_path")
        .when(is_blank(first_text("page.name")), "no_name")
        .when(amount(first_text("page.price")).isNull(), "no_price")
    )


def parse_product_pages(pages: DataFrame) -> DataFrame:
    """Parse each product page into a record with its raw `options` and `charts`, and a rejection `reason` if invalid.

    Missing optional strings default to '' and numbers to 0, matching the stored product table.
    """
    return parse_pages(pages, PRODUCT_PAGE_SELECTORS, "product").select(
        "page_id",
        "fetched_at",
        when(
            product_rejection_reason().isNotNull(),
            coalesce(capture_failure_reason(), product_rejection_reason()),
        ).alias("reason"),
        first_text("page.name").alias("name"),
        "url",
        col("fetched_at").cast("date").alias("crawling_date"),
        _parse_year_month(_get_fact_value("registered")).alias("registration_date"),
        null_to_empty(_get_fact_value("company")).alias("company"),
        null_to_empty(_get_fact_value("brand")).alias("brand"),
        coalesce(amount(_get_fact_value("heart")), lit(0)).alias("heart"),
        coalesce(parse_rating(first_text("page.grade")), lit(0.0)).alias("rate"),
        coalesce(amount(first_text(first("page.review_tab")["count"])), lit(0)).alias(
            "review_cnt"
        ),
        amount(first_text("page.price")).alias("price"),
        *[
            trim_whitespace(get(_split_category_path(), index)).alias(name)
            for index, name in enumerate(CATEGORY_PATH)
        ],
        found("page.review_tab").alias("has_review_tab"),
        col("page.options").alias("options"),
        "charts",
    )


def option_rows(product_pages: DataFrame) -> DataFrame:
    """Explode `parse_product_pages` options into rows, with a rejection `reason` if the name or KRW price is missing."""
    price_text = first_text("option.price")
    options = product_pages.select(
        "page_id", "fetched_at", "name", posexplode("options").alias("index", "option")
    )
    return options.select(
        "page_id",
        "fetched_at",
        "name",
        (col("index") + 1).alias("option_no"),
        first_text("option.name").alias("option_name"),
        price_text.alias("price_text"),
        when(
            price_text.contains(WON_SUFFIX),
            amount(substring_index(price_text, WON_SUFFIX, 1)),
        ).alias("option_price"),
    ).withColumn(
        "reason",
        when(is_blank("option_name"), "no_name").when(
            col("option_price").isNull(), "no_price"
        ),
    )


@query
def product_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed record for each valid product page: one with a name, a price and four category levels."""
    pages = parse_product_pages(read_table(spark, data_dir, "shop_pages"))
    return filter_valid_rows(pages).select("page_id", *RECORD_COLUMNS, "has_review_tab")
