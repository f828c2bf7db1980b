"""Parse listing responses, each of which records one attempt to fetch a page of a category's product list as JSON.

A work list *item* is a (category, product set) pair, and a *crawl* covers one item on one day. A response is *valid*
(`is_good`) if it has status 200 and a JSON body with a total and a product list, whose elements are its *entries*.
The *selected response* for a page of a crawl is its first valid response within the attempt limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    to_json,
    try_variant_get,
    when,
)

from shelfspark.extract.pages import BLOCK_PAGE_SELECTORS, is_block_page
from shelfspark.functions.json_values import (
    allow_duplicate_json_keys,
    json_amount,
    json_integer,
    json_text,
    parse_json_document,
)
from shelfspark.functions.markup import Selector, Tag, first_text, select_elements
from shelfspark.functions.text import is_blank, trim_whitespace
from shelfspark.operators.merge import first_per_key
from shelfspark.operators.sizing import repartition_small_input, with_costly_column
from shelfspark.scratch import checkpoint

# Crawler settings: entries per page, pages per crawl and attempts per page.
PAGE_SIZE = 80
PAGE_LIMIT = 10
MAX_ATTEMPTS = 10

ITEM_KEY = ["ctg_id", "product_set"]
CRAWL_KEY = [*ITEM_KEY, "crawl_date"]
PAGE_KEY = [*CRAWL_KEY, "page_no"]

# Titles of the error pages that proxies return when the shop does not respond.
GATEWAY_ERROR_TITLES = (
    "504 Gateway Timeout",
    "ERROR: The requested URL could not be retrieved",
)

# Entry schemas. Jobs that only need IDs use the ID-only type to reduce shuffle size.
FULL_ENTRY_TYPE = "variant"
ID_ONLY_ENTRY_TYPE = "struct<id: string>"


def with_results(responses: DataFrame, entry_type: str = FULL_ENTRY_TYPE) -> DataFrame:
    """Add `is_json`, `is_good` and, for valid responses, `total` and `entries` (an array of `entry_type`)."""
    allow_duplicate_json_keys(responses.sparkSession)
    document = parse_json_document(when(col("status") == 200, col("body")))
    result = struct(
        json_integer("_document", "$.shoppingResult.total").alias("total"),
        try_variant_get(
            "_document", "$.shoppingResult.products", f"array<{entry_type}>"
        ).alias("entries"),
    )
    parsed = with_costly_column(
        with_costly_column(repartition_small_input(responses), "_document", document),
        "_result",
        result,
    )
    is_valid = coalesce(
        (col("_result.total") >= 0) & col("_result.entries").isNotNull(), lit(False)
    )
    result_columns = {
        "is_json": col("_document").isNotNull(),
        "is_good": is_valid,
        "total": when(is_valid, col("_result.total")),
        "entries": when(is_valid, col("_result.entries")),
    }
    return parsed.withColumns(result_columns).drop("_document", "_result")


def checkpoint_results(responses: DataFrame) -> DataFrame:
    """Checkpoint `with_results` output so that each body is parsed once. Only invalid responses keep their body.

    `row_no` is unique even for duplicate rows, so callers can filter on a narrow projection and look up full rows later.
    """
    columns = {
        "body": when(~col("is_good"), col("body")),
        "row_no": monotonically_increasing_id(),
    }
    return checkpoint(with_results(responses).withColumns(columns))


def with_verdicts(results: DataFrame) -> DataFrame:
    """Add `is_blocked` and `verdict` ('ok' or the failure reason) to `with_results` output."""
    html = when(trim_whitespace("body").startswith("<"), col("body"))
    verdict = (
        when(col("status").isNull(), "failed")
        .when(col("is_good"), "ok")
        .when(is_blank("body"), "empty")
        .when(first_text("page.title").isin(*GATEWAY_ERROR_TITLES), "gateway")
        .when(is_block_page(), "blocked")
        .when(col("status") != 200, "bad_status")
        .when(~col("is_json"), "not_json")
        .otherwise("no_result")
    )
    return (
        with_costly_column(
            results,
            "page",
            select_elements(
                html, {**BLOCK_PAGE_SELECTORS, "title": Selector(Tag("title"))}
            ),
        )
        .withColumns(
            {
                "is_blocked": col("status").isNotNull() & is_block_page(),
                "verdict": verdict,
            }
        )
        .drop("page")
    )


def filter_valid_attempts(
    results: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Filter `with_results` output to valid responses within the attempt limit."""
    return results.filter(col("is_good") & (col("attempt") <= max_attempts))


def select_page_responses(
    results: DataFrame, max_attempts: int = MAX_ATTEMPTS, content: str = "entries"
) -> DataFrame:
    """Select each page's first valid response, if any, from `with_results` output, keeping the column named by `content`."""
    candidates = filter_valid_attempts(results, max_attempts).select(
        *PAGE_KEY, "attempt", "resp_id", "total", content
    )
    return first_per_key(candidates, PAGE_KEY, ["attempt", "resp_id"])


def filter_contiguous_pages(
    page_responses: DataFrame, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Keep each crawl's selected responses from page 1 up to `page_limit` or the first missing page."""
    page_rank = row_number().over(Window.partitionBy(*CRAWL_KEY).orderBy("page_no"))
    return (
        page_responses.filter(col("page_no").between(1, page_limit))
        .withColumn("_pages_so_far", page_rank)
        .filter(col("_pages_so_far") == col("page_no"))
        .drop("_pages_so_far")
    )


def entry_rows(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per `entry`, with its 1-based `position` within the page."""
    exploded = pages.select("*", posexplode("entries").alias("position", "entry"))
    return exploded.withColumn("position", col("position") + 1).drop("entries")


def entry_columns() -> list[Column]:
    """Return the common fields of a full `entry`, plus its JSON text because the rest is subject to schema drift."""
    return [
        json_text("entry", "$.id").alias("item_id"),
        json_text("entry", "$.title").alias("title"),
        json_text("entry", "$.brand").alias("brand"),
        json_amount("entry", "$.lowPrice").alias("low_price"),
        to_json("entry").alias("entry_json"),
    ]
