"""Resumable pipeline that loads a crawl's captures and reports the resulting changes per brand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfspark.analysis.brands import compute_brand_metrics, score_brands
from shelfspark.plans.crawl_refresh import CAPTURES, refresh_tables
from shelfspark.plans.weekly_analysis import stage_table, weekly_analysis_run
from shelfspark.queries import query
from shelfspark.sources.inputs import check_schemas, derive_run_id
from shelfspark.sources.schemas import STORED_TABLES
from shelfspark.sources.warehouse import Warehouse

PRODUCTS_PER_PART = 1_000_000

_COMPARED_METRICS = ("products", "reviews", "units", "score")


def compare_brands(before: DataFrame, after: DataFrame) -> DataFrame:
    """Full outer join the metrics of two brand evaluations, with nulls where a brand is missing from one side."""
    before_metrics = before.select(
        "brand_key", *[col(name).alias(f"{name}_before") for name in _COMPARED_METRICS]
    )
    columns = [
        column for name in _COMPARED_METRICS for column in (f"{name}_before", name)
    ]
    return before_metrics.join(after, "brand_key", "full").select("brand_key", *columns)


@query
def crawl_to_brand_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    part_size: int = PRODUCTS_PER_PART,
) -> DataFrame:
    """Refresh the stored tables from the captures, run the weekly analysis, and compare brands before and after.

    Tables missing from the warehouse in `output_dir` are imported from `data_dir`, and the analysis is written to the
    warehouse's `reports` directory. Each table, stage and sales load batch of `part_size` products is written under
    `run_id`, so rerunning with the same id skips completed work.
    """
    run_id, warehouse = run_id or derive_run_id(spark, data_dir, *CAPTURES), Warehouse(
        spark, output_dir
    )
    missing_tables = [
        name
        for name in (*STORED_TABLES, "lexicon")
        if not warehouse.table(name).exists()
    ]
    check_schemas(spark, data_dir, *CAPTURES, *missing_tables)
    warehouse.import_tables(data_dir, *missing_tables)
    refresh_tables(data_dir, warehouse, run_id, part_size)

    reports = Warehouse(spark, f"{warehouse.root}/reports")
    weekly_analysis_run(spark, warehouse.root, reports.root, run_id)
    comparison = stage_table(reports, "brand_comparison")
    if not comparison.has(run_id):
        previous_snapshots = [
            warehouse.table(name).read(before=run_id)
            for name in ("products", "reviews", "sales_counters")
        ]
        current_scores = stage_table(reports, "brand_evaluation").written(run_id)
        comparison.replace(
            compare_brands(
                score_brands(compute_brand_metrics(*previous_snapshots)), current_scores
            ),
            run_id,
        )
    return comparison.written(run_id)
