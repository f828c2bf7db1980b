"""Health metrics for listing page fetches: response classification, retries, durations and coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    when,
)

from shelfspark.crawl.work_list import pages_needed, with_category
from shelfspark.extract.listings import (
    CRAWL_KEY,
    ID_ONLY_ENTRY_TYPE,
    PAGE_KEY,
    PAGE_LIMIT,
    PAGE_SIZE,
    MAX_ATTEMPTS,
    select_page_responses,
    with_results,
    with_verdicts,
)
from shelfspark.functions.dates import micros_between
from shelfspark.operators.joins import deduplicate_by_key
from shelfspark.operators.ranking import exact_medians
from shelfspark.queries import query
from shelfspark.scratch import write_table
from shelfspark.sources.inputs import read_table, read_tables


def judged_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add `verdict` and `outcome`, plus `total` and the `entries` count for valid ones."""
    results = with_results(
        deduplicate_by_key(responses, ["resp_id"]), ID_ONLY_ENTRY_TYPE
    ).withColumn("entries", array_size("entries"))
    outcome = when(col("is_good"), "good").otherwise("rejected").alias("outcome")
    return with_verdicts(results).select(
        *responses.columns, "verdict", "total", "entries", outcome
    )


def summarize_attempts(
    responses: DataFrame, try_limit: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each page's attempt count, first successful response (if any) and number of redundant attempts after it.

    Attempts beyond `try_limit` are aggregated into one row, so the limit bounds the size of each window partition.
    """
    attempts = (
        with_results(responses, ID_ONLY_ENTRY_TYPE)
        .select(
            *PAGE_KEY,
            "resp_id",
            "is_good",
            least("attempt", lit(try_limit + 1)).alias("try_no"),
        )
        .distinct()
        .groupBy(*PAGE_KEY, "try_no")
        .agg(
            count("*").alias("tries"),
            F.min(when(col("is_good"), col("resp_id"))).alias("good_id"),
        )
    )
    succeeded_within_limit = col("good_id").isNotNull() & (col("try_no") <= try_limit)
    first_success = F.min(when(succeeded_within_limit, col("try_no"))).over(
        Window.partitionBy(*PAGE_KEY)
    )
    outcome = (
        when(count("attempt") > 0, "answered")
        .when(count("good_id") > 0, "too_late")
        .otherwise("given_up")
    )
    return (
        attempts.withColumn("attempt", first_success)
        .groupBy(*PAGE_KEY)
        .agg(
            F.sum("tries").alias("tries"),
            F.min(when(col("try_no") == col("attempt"), col("good_id"))).alias(
                "resp_id"
            ),
            F.min("attempt").alias("attempt"),
            outcome.alias("outcome"),
            F.sum(
                when(col("try_no") > col("attempt"), col("tries")).otherwise(0)
            ).alias("spare_tries"),
        )
    )


def compute_fetch_durations(responses: DataFrame, work_list: DataFrame) -> DataFrame:
    """Summarize fetch durations by category and page number, in seconds from first attempt start to last attempt end."""
    group_cols = ["category", "page_no"]
    micros = micros_between(F.min("started_at"), F.max("finished_at"))
    fetches = with_category(
        responses.groupBy(*PAGE_KEY).agg(
            when(micros >= 0, micros / 1e6).alias("seconds")
        ),
        work_list,
    )
    stats = fetches.groupBy(*group_cols).agg(
        count("*").alias("fetches"),
        count("seconds").alias("timed"),
        avg("seconds").alias("avg_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    return stats.join(
        exact_medians(fetches, group_cols, "seconds"), group_cols, "left"
    ).select(
        *group_cols,
        "fetches",
        "timed",
        "avg_seconds",
        col("median").alias("median_seconds"),
        "max_seconds",
    )


def compute_response_time_percentiles(
    responses: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate latency percentiles per crawl day and product set; relative rank error is at most 1/`accuracy`."""
    latency_ms = floor(micros_between(col("started_at"), col("finished_at")) / 1000)
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return (
        responses.select(
            "resp_id", "crawl_date", "product_set", latency_ms.alias("millis")
        )
        .filter(col("millis") >= 0)
        .distinct()
        .groupBy("crawl_date", "product_set")
        .agg(
            count("*").alias("responses"),
            F.max("millis").alias("max_ms"),
            percentile_approx("millis", list(quantiles.values()), accuracy).alias(
                "percentiles"
            ),
        )
        .withColumns(
            {name: col("percentiles")[index] for index, name in enumerate(quantiles)}
        )
        .drop("percentiles")
    )


def compute_crawl_coverage(
    responses: DataFrame, page_size: int = PAGE_SIZE, page_limit: int = PAGE_LIMIT
) -> DataFrame:
    """Compare each crawl's fetched pages and entries with those expected from the total on its first page."""
    page_responses = select_page_responses(
        with_results(
            responses.filter(col("page_no").between(1, page_limit)), ID_ONLY_ENTRY_TYPE
        )
    )
    # Each crawl has at most `page_limit` responses here, so it is safe to collect them into one row.
    crawl_responses = page_responses.groupBy(*CRAWL_KEY).agg(
        F.max(when(col("page_no") == 1, col("total"))).alias("total"),
        collect_list(struct("page_no", col("entries.id").alias("ids"))).alias(
            "answers"
        ),
    )
    planned_responses = F.filter(
        coalesce("answers", array()),
        lambda page: page["page_no"] <= col("planned_pages"),
    )
    crawls = (
        responses.select(*CRAWL_KEY)
        .distinct()
        .join(crawl_responses, CRAWL_KEY, "left")
        .withColumn(
            "planned_pages",
            greatest(pages_needed(col("total"), page_size, page_limit), lit(1)),
        )
        .withColumn("answers", planned_responses)
    )
    missing_pages = array_except(sequence(lit(1), "planned_pages"), "answers.page_no")
    expected_entries = when(
        col("total").isNotNull(), least("total", lit(page_size * page_limit))
    )
    entry_ids = flatten("answers.ids")
    has_all_entries = coalesce(
        col("distinct_items") >= col("expected_entries"), lit(False)
    )
    return crawls.select(
        *CRAWL_KEY,
        "total",
        "planned_pages",
        array_join(missing_pages.cast("array<string>"), ",").alias("missing_pages"),
        expected_entries.alias("expected_entries"),
        size(entry_ids).cast("bigint").alias("entries"),
        size(array_distinct(array_compact(entry_ids)))
        .cast("bigint")
        .alias("distinct_items"),
    ).withColumn("is_complete", (col("missing_pages") == "") & has_all_entries)


@query
def classify_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write listing responses partitioned into good and rejected, and return each response's classification."""
    classified = judged_responses(read_table(spark, data_dir, "listing_responses"))
    written = write_table(
        classified, "judged_responses", output_dir, folders=["outcome"]
    )
    return written.select("resp_id", "verdict", "total", "entries")


@query
def first_good_attempts(
    spark: SparkSession, data_dir: str, try_limit: int = MAX_ATTEMPTS
) -> DataFrame:
    """Report whether each listing page fetch succeeded within the attempt limit, after it, or not at all."""
    return summarize_attempts(
        read_table(spark, data_dir, "listing_responses"), try_limit
    )


@query
def fetch_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum listing page fetch time, including retries, by category and page."""
    return compute_fetch_durations(
        *read_tables(spark, data_dir, "listing_responses", "work_list")
    )


@query
def approx_fetch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 response times for each crawl day and product set."""
    return compute_response_time_percentiles(
        read_table(spark, data_dir, "listing_responses")
    )


@query
def listing_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing crawl's expected and actual coverage, and list the missing pages."""
    return compute_crawl_coverage(read_table(spark, data_dir, "listing_responses"))
