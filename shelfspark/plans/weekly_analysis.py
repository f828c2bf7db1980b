"""Weekly analysis job: imputation, sentiment, weekly facts, brands, new reviews and word network."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from shelfspark.analysis.brands import compute_brand_metrics, score_brands
from shelfspark.analysis.imputation import (
    forward_fill_daily_prices,
    fill_product_fields,
)
from shelfspark.analysis.sentiment import tag_reviews
from shelfspark.analysis.word_network import build_review_edges
from shelfspark.concurrency import run_concurrently
from shelfspark.plans.review_upkeep import analyse_new_reviews
from shelfspark.plans.weekly_facts import write_weekly_facts
from shelfspark.queries import query
from shelfspark.sources.inputs import check_schemas, read_tables, derive_run_id
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse

_INPUTS = ("products", "price_history", "sales_counters", "reviews", "lexicon")


def stage_table(warehouse: Warehouse, name: str) -> VersionedTable:
    """Return a stage's output table, which has one version per run."""
    return VersionedTable(warehouse.spark, f"{warehouse.root}/{name}")


def _build_stages(
    data_dir: str, warehouse: Warehouse, run_id: str
) -> dict[str, Callable[[], DataFrame]]:
    products, prices, counters, reviews, lexicon = read_tables(
        warehouse.spark, data_dir, *_INPUTS
    )
    # Track analysed reviews per run, so that another run over the same week tags them again.
    run_warehouse = Warehouse(warehouse.spark, f"{warehouse.root}/runs/{run_id}")
    return {
        "impute_product_fields": lambda: fill_product_fields(products),
        "impute_prices_forward": lambda: forward_fill_daily_prices(prices),
        "review_sentiment_tags": lambda: tag_reviews(reviews, lexicon),
        "weekly_product_facts": lambda: write_weekly_facts(
            [products, prices, counters, reviews], warehouse
        ),
        "brand_evaluation": lambda: score_brands(
            compute_brand_metrics(products, reviews, counters)
        ),
        "new_review_analysis": lambda: analyse_new_reviews(
            reviews, lexicon, run_warehouse, run_id
        ),
        "word_network_edges": lambda: build_review_edges(reviews),
    }


@query
def weekly_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the seven weekly analysis tables and return the row count of each.

    The stages are independent and run concurrently. A stage is finished once its table has a committed version
    labelled `run_id`; a restarted run skips finished stages.
    """
    run_id = run_id or derive_run_id(spark, data_dir, *_INPUTS)
    check_schemas(spark, data_dir, *_INPUTS)
    warehouse = Warehouse(spark, output_dir)

    def run_stage(
        stage_no: int, name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        table = stage_table(warehouse, name)
        if not table.has(run_id):
            table.replace(compute(), run_id)
        return table.written(run_id).agg(
            lit(name).alias("stage"),
            lit(stage_no).alias("stage_no"),
            count("*").alias("rows_written"),
        )

    stages = enumerate(_build_stages(data_dir, warehouse, run_id).items(), start=1)
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(run_stage, i, *stage) for i, stage in stages]
        ),
    )
