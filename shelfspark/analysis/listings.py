"""Category listing analysis: rank changes, listed versus stored prices, and schema drift."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    desc,
    explode,
    flatten,
    length,
    lit,
    schema_of_variant,
    sort_array,
    to_json,
    try_element_at,
    unix_date,
    when,
)

from shelfspark.crawl.work_list import with_category
from shelfspark.extract.listings import (
    ID_ONLY_ENTRY_TYPE,
    ITEM_KEY,
    PAGE_KEY,
    PAGE_SIZE,
    entry_columns,
    entry_rows,
    select_page_responses,
    filter_contiguous_pages,
    with_results,
)
from shelfspark.functions.dates import week_start
from shelfspark.functions.json_values import json_text, json_type
from shelfspark.functions.shop import brand_key, positive_or_null
from shelfspark.functions.text import is_blank, null_to_empty
from shelfspark.operators.joins import lookup
from shelfspark.operators.json_columns import reserve_column_name, members
from shelfspark.operators.merge import first_per_key, last_per_key
from shelfspark.operators.sizing import with_costly_column
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, write_table
from shelfspark.sources.inputs import read_table, read_tables

_DOUBLE_DIGITS = 15
_ENTRY_KEY = [*PAGE_KEY, "position"]
_SNAPSHOT_KEY = [*ITEM_KEY, "week_start"]


def build_weekly_snapshots(responses: DataFrame, entry_type: str) -> DataFrame:
    """Return the pages of each item's latest crawl per week, flagging whether the adjacent weeks have a snapshot."""
    pages = filter_contiguous_pages(
        select_page_responses(with_results(responses, entry_type))
    )
    # The page limit caps an item's responses per day, so window size is bounded by the number of days.
    week_window = Window.partitionBy(*ITEM_KEY).orderBy(unix_date("week_start"))
    snapshot_flags = {
        "is_snapshot": col("crawl_date")
        == F.max("crawl_date").over(week_window.rangeBetween(0, 0)),
        "has_before": count("*").over(week_window.rangeBetween(-7, -7)) > 0,
        "has_after": count("*").over(week_window.rangeBetween(7, 7)) > 0,
    }
    return (
        pages.withColumn("week_start", week_start("crawl_date"))
        .withColumns(snapshot_flags)
        .filter("is_snapshot")
    )


def _listing_rank(page_size: int) -> Column:
    return (col("page_no") - 1) * page_size + col("position")


def compute_rank_changes(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Compute week-over-week product rank changes between each item's weekly snapshots."""
    snapshots = build_weekly_snapshots(responses, ID_ONLY_ENTRY_TYPE)
    rank = _listing_rank(page_size)
    # Each entry is used twice: as the current rank in its own week, and as the previous rank in the next.
    is_current = col("is_now")
    current_rank = col("rank_now")
    previous_rank = col("rank_before")
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(current_rank.isNull(), "left")
        .when(current_rank < previous_rank, "up")
        .when(current_rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        snapshots.withColumn("is_now", explode(lit([True, False])))
        .filter(when(is_current, col("has_before")).otherwise(col("has_after")))
        .withColumn(
            "week_start", date_add("week_start", when(is_current, 0).otherwise(7))
        )
        .transform(entry_rows)
        .filter(col("entry.id").isNotNull())
        .groupBy(*_SNAPSHOT_KEY, col("entry.id").alias("item_id"))
        .agg(
            F.min(when(is_current, rank)).alias("rank_now"),
            F.min(when(~is_current, rank)).alias("rank_before"),
        )
        .withColumn("movement", movement)
    )


def compute_shelf_shares(
    responses: DataFrame, work_list: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Compute each brand's slot count, shelf share and best rank per category, product set and week.

    A slot is a distinct product id in a weekly snapshot, with the page, rank and brand of its first entry. The brand
    comes from the entry, so products missing from the catalog are included. A missing brand gets the key ''.
    """
    entries = entry_rows(
        build_weekly_snapshots(responses, "struct<id: string, brand: string>")
    )
    valid_entries = entries.select(
        *_SNAPSHOT_KEY, "page_no", "position", "entry.*"
    ).dropna(subset="id")
    slots = first_per_key(
        valid_entries, [*_SNAPSHOT_KEY, "id"], ["page_no", "position"]
    )
    item_stats = slots.groupBy(
        *_SNAPSHOT_KEY, null_to_empty(brand_key()).alias("brand_key")
    ).agg(
        count("*").alias("slots"),
        count_if(col("page_no") == 1).alias("first_page_slots"),
        F.min(_listing_rank(page_size)).alias("best_rank"),
    )
    shelf_key = ["category", "product_set", "week_start"]
    sums = [F.sum(name).alias(name) for name in ("slots", "first_page_slots")]
    categorized = with_category(checkpoint(item_stats), work_list)
    brands = checkpoint(
        categorized.groupBy(*shelf_key, "brand_key").agg(
            *sums, F.min("best_rank").alias("best_rank")
        )
    )
    totals = brands.groupBy(*shelf_key).agg(F.sum("slots").alias("all_slots"))
    return (
        lookup(brands, totals, shelf_key)
        .withColumn("shelf_share", col("slots") / col("all_slots"))
        .drop("all_slots")
    )


def extract_listing_entries(
    responses: DataFrame, product_set: str = "model"
) -> DataFrame:
    """Extract entries with a non-blank title from all page responses of a product set."""
    page_responses = select_page_responses(
        with_results(responses.filter(col("product_set") == product_set))
    )
    return (
        entry_rows(page_responses)
        .select("crawl_date", "resp_id", "position", *entry_columns())
        .filter(~is_blank("title"))
    )


def match_listings_to_catalog(
    responses: DataFrame, products: DataFrame, product_set: str = "model"
) -> DataFrame:
    """Match each title's latest listing to the catalog by name and compute the price difference."""
    latest_listings = last_per_key(
        extract_listing_entries(responses, product_set).select(
            "title", "crawl_date", "resp_id", "position", "low_price"
        ),
        ["title"],
        ["crawl_date", "resp_id", -col("position")],
        count("*").alias("sightings"),
    )
    catalog = products.select("name", "prd_id", positive_or_null("price")).toDF(
        "title", "prd_id", "price"
    )
    deduplicated_catalog = first_per_key(
        catalog, ["title"], ["prd_id"], count("*").alias("namesakes")
    )
    return latest_listings.join(deduplicated_catalog, "title", "left").select(
        "title",
        "sightings",
        col("crawl_date").alias("last_seen"),
        col("low_price").alias("listed_price"),
        coalesce("namesakes", lit(0)).alias("namesakes"),
        "prd_id",
        (col("low_price") - col("price")).alias("price_gap"),
    )


def extract_entry_fields(responses: DataFrame) -> DataFrame:
    """Return one row per JSON object entry, with its `fields` as a map from field name to VARIANT."""
    entries = entry_rows(select_page_responses(with_results(responses))).select(
        *_ENTRY_KEY, members("entry").alias("fields")
    )
    return entries.filter(col("fields").isNotNull())


def profile_entry_fields(entries: DataFrame) -> DataFrame:
    """Profile `extract_entry_fields` output per product set and field: completeness, date range and types.

    `column_types` lists the Spark types that represent the values losslessly; 'json' means JSON text, and 'small'
    means integers that also fit in a double.
    """
    value_type = col("json_type")
    fits_double = length(json_text("value")) <= _DOUBLE_DIGITS
    column_type = (
        when(value_type.isin("string", "boolean"), value_type)
        .when(value_type != "number", "json")
        .when(
            schema_of_variant("value") == "BIGINT",
            when(fits_double, "small").otherwise("bigint"),
        )
        .when(fits_double, "double")
        .otherwise("json")
    )
    entry_counts = entries.groupBy("product_set").count()
    return (
        entries.select(
            "product_set", "crawl_date", explode("fields").alias("field", "value")
        )
        .transform(with_costly_column, "json_type", json_type("value"))
        .filter(value_type.isNotNull())
        .groupBy("product_set", "field")
        .agg(
            count("*").alias("filled"),
            F.min("crawl_date").alias("first_day"),
            F.max("crawl_date").alias("last_day"),
            array_join(sort_array(collect_set(value_type)), ",").alias("json_types"),
            collect_set(column_type).alias("column_types"),
        )
        .join(entry_counts, "product_set")
        .withColumn("missing", col("count") - col("filled"))
        .select(
            "product_set",
            "field",
            "filled",
            "missing",
            "first_day",
            "last_day",
            "json_types",
            "column_types",
        )
    )


def _cast_field(field: Row) -> Column:
    """Cast a field's values to their common type, falling back to JSON text."""
    types = set(field.column_types)
    for numeric_type in ("bigint", "double"):
        if types <= {"small", numeric_type}:
            types = {numeric_type}
    value = try_element_at("fields", lit(field.field))
    return (
        value.cast(types.pop())
        if len(types) == 1 and types != {"json"}
        else to_json(value)
    )


def flatten_entry_fields(entries: DataFrame, profile: DataFrame) -> DataFrame:
    """Flatten entries to one column per field (null if absent), keeping the original name in column metadata."""
    fields = (
        profile.groupBy("field")
        .agg(
            F.sum("filled").alias("filled"),
            flatten(collect_set("column_types")).alias("column_types"),
        )
        .orderBy(desc("filled"), "field")
        .collect()
    )
    used_names = set(_ENTRY_KEY)
    columns = [
        _cast_field(field).alias(
            reserve_column_name(field.field, used_names),
            metadata={"field": field.field},
        )
        for field in fields
    ]
    return entries.select(*_ENTRY_KEY, *columns)


@query
def listing_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products entered, left or changed rank in each category's listing, week over week."""
    return compute_rank_changes(read_table(spark, data_dir, "listing_responses"))


@query
def brand_shelf_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's shelf share and best rank in each category's weekly listings."""
    return compute_shelf_shares(
        *read_tables(spark, data_dir, "listing_responses", "work_list")
    )


@query
def listing_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match listed products to catalog ids by name and compare listed and stored prices."""
    return match_listings_to_catalog(
        *read_tables(spark, data_dir, "listing_responses", "products")
    )


@query
def listing_field_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all listing entries to one table with a column per field, and report when each field was populated."""
    entries = checkpoint(
        extract_entry_fields(read_table(spark, data_dir, "listing_responses"))
    )
    profile = checkpoint(profile_entry_fields(entries))
    write_table(flatten_entry_fields(entries, profile), "listing_entries", output_dir)
    return profile.drop("column_types")
