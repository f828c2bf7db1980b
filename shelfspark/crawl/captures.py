"""Browser capture monitoring: page validation, latest capture per URL and request latency per host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    stack,
    struct,
    when,
)

from shelfspark.extract.browser_log import parse_log_events
from shelfspark.extract.category_pages import CARD_TAG
from shelfspark.extract.offer_pages import OFFERS_PAGE, SELLER_TABLE
from shelfspark.extract.pages import (
    BLOCK_PAGE_SELECTORS,
    capture_failure_reason,
    parse_pages,
)
from shelfspark.extract.product_pages import (
    REQUIRED_PRODUCT_SELECTORS,
    product_rejection_reason,
)
from shelfspark.extract.review_pages import REVIEWED_PRODUCT
from shelfspark.functions.dates import micros_between
from shelfspark.functions.markup import Selector, first_text, found
from shelfspark.functions.text import UNKNOWN, regexp_extract_or_null, is_blank
from shelfspark.operators.joins import sparse_join, lookup
from shelfspark.operators.merge import first_per_key, last_per_key
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, write_table
from shelfspark.sources.inputs import read_table, read_tables

# Browser log events that mark the start and end of a request.
REQUEST_SENT = "Network.requestWillBeSent"
RESPONSE_RECEIVED = "Network.responseReceived"
LOADING_FAILED = "Network.loadingFailed"

_REQUIRED_SELECTORS = {
    **BLOCK_PAGE_SELECTORS,
    **REQUIRED_PRODUCT_SELECTORS,
    **REVIEWED_PRODUCT,
    "summary": OFFERS_PAGE["summary"],
    "sellers": Selector(SELLER_TABLE, text=False),
    "cards": Selector(CARD_TAG, text=False),
}


def _find_orphan_pages(pages: DataFrame, products: DataFrame) -> DataFrame:
    """Return the pages that match no stored product: review pages by product name, offers pages by URL."""
    names = parse_pages(pages, REVIEWED_PRODUCT, "review").select(
        "page_id", "kind", first_text("page.product")
    )
    urls = pages.filter(col("kind") == "offers").select("page_id", "kind", "url")
    product_refs = checkpoint(names.union(urls).toDF("page_id", "kind", "product"))
    product_keys = products.select(
        stack(lit(2), lit("review"), "name", lit("offers"), "url").alias(
            "kind", "product"
        )
    )
    unmatched = lookup(
        product_refs, product_keys.distinct(), ["kind", "product"], "left_anti"
    )
    return checkpoint(unmatched.select("page_id", lit(True).alias("is_unknown")))


def judged_pages(pages: DataFrame, products: DataFrame) -> DataFrame:
    """Validate pages, keeping all columns and adding a rejection `reason` ('ok' for valid pages).

    Only the unknown-product check needs a join. All other checks run during the scan, without a shuffle.
    """
    kind = col("kind")
    unknown_product = when(col("is_unknown"), "unknown_product")
    review_reason = when(is_blank(first_text("page.product")), "no_name").otherwise(
        unknown_product
    )
    no_summary = when(~found("page.summary"), "no_summary")
    no_sellers = when(~found("page.sellers"), "no_sellers")
    content_reason = (
        when(kind == "product", product_rejection_reason())
        .when(kind == "review", review_reason)
        .when(kind == "offers", coalesce(no_summary, unknown_product, no_sellers))
        .when(kind == "category", when(~found("page.cards"), "no_cards"))
        .otherwise("unknown_kind")
    )
    flagged = sparse_join(
        pages, _find_orphan_pages(pages, products), ["page_id"], "left"
    )
    parsed = parse_pages(
        flagged.withColumn("whole", struct(*pages.columns)), _REQUIRED_SELECTORS
    )
    return parsed.select(
        "whole.*",
        coalesce(capture_failure_reason(), content_reason, lit("ok")).alias("reason"),
    )


def get_latest_captures(pages: DataFrame) -> DataFrame:
    """Return the latest capture per page kind and URL, with the capture count and first fetch time."""
    return last_per_key(
        pages.select(
            "kind", "url", "page_id", "fetched_at", length("html").alias("html_chars")
        ),
        ["kind", "url"],
        ["fetched_at", "page_id"],
        count("*").alias("captures"),
        F.min("fetched_at").alias("first_fetched_at"),
    )


def get_request_outcomes(browser_log: DataFrame) -> DataFrame:
    """Return one row per request with its `url` and, if it ended, the end event's `method` and latency in `millis`."""
    request_key = ["page_id", "request_id"]
    order_cols = ["logged_at", "entry_id"]
    events = checkpoint(
        parse_log_events(browser_log)
        .filter(col("method").isin(REQUEST_SENT, RESPONSE_RECEIVED, LOADING_FAILED))
        .dropna(subset=["request_id", "logged_at"])
        .select(*request_key, *order_cols, "method", "url")
    )
    start_events = first_per_key(
        events.filter(col("method") == REQUEST_SENT), request_key, order_cols
    ).select(*request_key, "url", col("logged_at").alias("sent_at"))
    end_candidates = lookup(
        events.filter(col("method") != REQUEST_SENT).drop("url"),
        start_events.drop("url"),
        request_key,
    )
    end_events = first_per_key(
        end_candidates.filter(col("logged_at") >= col("sent_at")),
        request_key,
        order_cols,
    )
    latency_ms = micros_between(col("sent_at"), col("logged_at")) / 1000
    return start_events.join(
        end_events.select(*request_key, "method", latency_ms.alias("millis")),
        request_key,
        "left",
    )


def summarize_host_timings(browser_log: DataFrame) -> DataFrame:
    """Count answered, failed and unfinished requests per host, and compute the mean response time."""
    host = coalesce(lower(regexp_extract_or_null("url", "://([^/]*)")), lit(UNKNOWN))
    has_response = col("method") == RESPONSE_RECEIVED
    return (
        get_request_outcomes(browser_log)
        .groupBy(host.alias("host"))
        .agg(
            count("*").alias("requests"),
            count_if(has_response).alias("answered"),
            count_if(col("method") == LOADING_FAILED).alias("failed"),
            count_if(col("method").isNull()).alias("unfinished"),
            avg(when(has_response, col("millis"))).alias("avg_ms"),
        )
    )


@query
def page_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write full captures partitioned into accepted and quarantined; return each one's rejection reason or 'ok'."""
    outcome = when(col("reason") == "ok", "accepted").otherwise("quarantined")
    classified = judged_pages(
        *read_tables(spark, data_dir, "shop_pages", "products")
    ).withColumn("outcome", outcome)
    return write_table(
        classified, "judged_pages", output_dir, folders=["outcome"]
    ).select("page_id", "kind", "reason")


@query
def latest_capture_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest capture for each URL and page kind."""
    return get_latest_captures(read_table(spark, data_dir, "shop_pages"))


@query
def browser_request_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize browser request outcomes and mean response time by host, to find slow or failing hosts."""
    return summarize_host_timings(read_table(spark, data_dir, "browser_log"))
