"""Weekly listing archive with a typed column per entry field, so consumers do not need to parse JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from shelfspark.crawl.work_list import with_category
from shelfspark.extract.listings import (
    CRAWL_KEY,
    PAGE_KEY,
    entry_columns,
    entry_rows,
    select_page_responses,
    checkpoint_results,
)
from shelfspark.functions.dates import week_label, year_label
from shelfspark.operators.json_columns import (
    ARRAY_ELEMENT_KEY,
    JsonSchema,
    infer_json_schema,
    members,
    misfits,
    typed_columns,
)
from shelfspark.operators.sizing import repartition_small_input, with_costly_column
from shelfspark.plans.listing_archive import WEEK_FOLDERS
from shelfspark.plans.listing_load import SITE
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_tables
from shelfspark.sources.partitioned import PartitionedTable
from shelfspark.sources.warehouse import Warehouse

# Entry fields that reports depend on. These columns always exist with these types, regardless of the crawled data.
DECLARED_FIELDS = {
    ("reviewCount",): "bigint",
    ("score",): "double",
    ("sellerCount",): "bigint",
    ("shipFee",): "bigint",
    ("store",): "object",
    ("store", "name"): "string",
    ("store", "grade"): "bigint",
    ("tags",): "array",
    ("tags", ARRAY_ELEMENT_KEY): "string",
}

_PARTITION_COLUMNS = ["site", "product_set", "category", *WEEK_FOLDERS]
_METADATA_COLUMNS = ["site", *PAGE_KEY, "position", "category", *WEEK_FOLDERS]
_COMMON_FIELDS = ["item_id", "title", "brand", "low_price"]


def _evolve_archive_schema(entries: DataFrame, warehouse: Warehouse) -> JsonSchema:
    """Merge the fields of `entries` into the archive schema. It is saved before the data, so it covers every file."""
    schema_table = warehouse.side_table(
        "typed_listing_fields", "field_no int, path array<string>, kind string"
    )
    stored_schema = {
        tuple(path): field_type
        for _, path, field_type in sorted(schema_table.read().collect())
    }
    merged_schema = infer_json_schema(
        entries, "entry", stored_schema or DECLARED_FIELDS
    )
    if merged_schema != stored_schema:
        rows = [
            (field_no, list(path), field_type)
            for field_no, (path, field_type) in enumerate(merged_schema.items())
        ]
        schema_table.replace(
            warehouse.spark.createDataFrame(rows, schema_table.schema).repartition(1)
        )
    return merged_schema


def archive_typed_entries(
    responses: DataFrame, work_list: DataFrame, warehouse: Warehouse, site: str
) -> DataFrame:
    """Write the responses' JSON object entries to the site's weekly partitions and return the full archive.

    Objects and arrays become nested columns. A value that does not match its column type is set to null and preserved
    as JSON in the `misfits` map. Existing rows from the same crawls are replaced; other crawls and sites are unchanged.
    """
    results = checkpoint_results(responses)
    page_responses = with_category(
        checkpoint(select_page_responses(results, content="row_no")), work_list
    )
    pages = checkpoint(
        results.select("row_no", "entries").join(page_responses, "row_no")
    )
    entries = with_costly_column(
        entry_rows(repartition_small_input(pages)), "fields", members("entry")
    ).dropna(subset="fields")

    schema = _evolve_archive_schema(entries, warehouse)
    fields = col("fields")
    labels = {
        "site": lit(site),
        "year_label": year_label("crawl_date"),
        "week_label": week_label("crawl_date"),
    }
    field_columns = [
        misfits(fields, schema).alias("misfits"),
        *typed_columns(
            fields, schema, {*_METADATA_COLUMNS, *_COMMON_FIELDS, "misfits"}
        ),
    ]
    rows = checkpoint(
        entries.withColumns(labels).select(
            *_METADATA_COLUMNS, *entry_columns()[: len(_COMMON_FIELDS)], *field_columns
        )
    )
    archive = PartitionedTable(
        warehouse.spark,
        f"{warehouse.root}/typed_listings",
        rows.schema.toDDL(),
        _PARTITION_COLUMNS,
    )
    archive.replace_rows(rows, CRAWL_KEY)
    return archive.read()


@query
def listing_typed_archive(
    spark: SparkSession, data_dir: str, site: str = SITE, output_dir: str | None = None
) -> DataFrame:
    """Write a site's weekly listing files with a typed column per entry field, and return their main columns."""
    responses, work_list = read_tables(
        spark, data_dir, "listing_responses", "work_list"
    )
    archive = archive_typed_entries(
        responses, work_list, Warehouse(spark, output_dir), site
    )
    return archive.filter(col("site") == site).select(
        *_METADATA_COLUMNS,
        *_COMMON_FIELDS,
        col("reviewCount").alias("review_count"),
        "score",
        col("sellerCount").alias("seller_count"),
        col("shipFee").alias("ship_fee"),
        col("store.name").alias("store_name"),
        col("store.grade").alias("store_grade"),
        array_join("tags", ",").alias("tags"),
    )
