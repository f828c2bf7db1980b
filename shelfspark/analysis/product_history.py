"""Product change history (SCD Type 2), recovering the values that upserts to the product table overwrite."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct

from shelfspark.extract.pages import CAPTURE_ORDER_COLUMNS, filter_valid_rows
from shelfspark.extract.product_pages import parse_product_pages
from shelfspark.operators.ranking import with_range_slices, with_lag_and_lead
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_table

TRACKED_COLUMNS = ["price", "brand", "company"]


def build_product_versions(records: DataFrame) -> DataFrame:
    """Collapse a name's consecutive captures with equal `TRACKED_COLUMNS` into one version, valid until the next.

    Captures can be heavily skewed toward one name, so they are compared in range slices instead of a single window.
    """
    tracked_values = struct(*TRACKED_COLUMNS)
    captures = with_range_slices(
        checkpoint(records.select("name", *CAPTURE_ORDER_COLUMNS, *TRACKED_COLUMNS)),
        ["name"],
        CAPTURE_ORDER_COLUMNS,
    )
    changes = (
        with_lag_and_lead(captures, ["name"], CAPTURE_ORDER_COLUMNS, tracked_values)
        .filter(~tracked_values.eqNullSafe(col("previous")))
        .select(
            *captures.columns,
            col("position").alias("capture_no"),
            col("group_size").alias("all_captures"),
        )
    )
    version_start = struct("fetched_at", "capture_no")
    return with_lag_and_lead(
        checkpoint(changes), ["name"], CAPTURE_ORDER_COLUMNS, version_start
    ).select(
        "name",
        col("position").cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        (
            coalesce("next.capture_no", col("all_captures") + 1) - col("capture_no")
        ).alias("captures"),
    )


@query
def product_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product name's price, brand and company history from captured pages, with validity periods."""
    return build_product_versions(
        filter_valid_rows(
            parse_product_pages(read_table(spark, data_dir, "shop_pages"))
        )
    )
