"""Product catalog analysis: brands, categories, options, duplicate detection and sampling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    sha2,
    struct,
    when,
)

from shelfspark.functions.shop import brand_key, positive_or_null
from shelfspark.functions.text import is_blank, or_unknown
from shelfspark.operators.graph.components import connected_components
from shelfspark.operators.joins import lookup
from shelfspark.operators.ranking import exact_medians
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_table, read_tables
from shelfspark.sources.schemas import CATEGORY_PATH


def get_product_brands(products: DataFrame) -> DataFrame:
    """Return `prd_id` and `brand_key` for products that have a brand."""
    return products.filter(~is_blank("brand")).select(
        "prd_id", brand_key().alias("brand_key")
    )


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return `prd_id` and `ctg_1` for products that have a top-level category."""
    return products.filter(~is_blank("ctg_1")).select("prd_id", "ctg_1")


def product_ids(products: DataFrame) -> DataFrame:
    """Map each product `name` to the lowest `prd_id` with that name."""
    return products.groupBy("name").agg(F.min("prd_id").alias("prd_id"))


def find_unknown_products(products: DataFrame, *tables: DataFrame) -> DataFrame:
    """Return the `prd_id`s in `tables` that are missing from `products`, flagged as `is_unknown`.

    The result is usually small enough to broadcast even when `products` is not, which avoids shuffling `tables`.
    """
    referenced_ids = reduce(
        DataFrame.union, [df.select("prd_id") for df in tables]
    ).distinct()
    return referenced_ids.join(products, "prd_id", "left_anti").withColumn(
        "is_unknown", lit(True)
    )


def summarize_categories(products: DataFrame, options: DataFrame) -> DataFrame:
    """Roll up counts and prices for every category path prefix, from the whole shop (level 0) to level 4.

    Blank categories become 'unknown'; category columns deeper than a row's level are ''.
    """
    group_cols = ["level", *CATEGORY_PATH]

    def explode_levels(df: DataFrame) -> DataFrame:
        path_cols = {
            col_name: when(col("level") > index, or_unknown(col_name)).otherwise("")
            for index, col_name in enumerate(CATEGORY_PATH)
        }
        levels = explode(sequence(lit(0), lit(len(CATEGORY_PATH))))
        return df.withColumn("level", levels).withColumns(
            {**path_cols, "price": positive_or_null("price")}
        )

    option_counts = options.groupBy("prd_id").agg(
        count_distinct("option_name").alias("options")
    )
    enriched_products = products.withColumn("brand_key", brand_key()).join(
        option_counts, "prd_id", "left"
    )
    totals = (
        explode_levels(enriched_products)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("products"),
            count_distinct("brand_key").alias("brands"),
            F.sum(coalesce("options", lit(0))).alias("options"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    return totals.join(
        exact_medians(explode_levels(products), group_cols, "price"), group_cols, "left"
    ).select(
        *group_cols,
        "products",
        "brands",
        "options",
        "min_price",
        col("median").alias("median_price"),
        "max_price",
    )


def compute_option_price_ranges(options: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's cheapest and most expensive option, and the cheapest's `markup` over the advertised price.

    An option stored with multiple prices uses the lowest. Ties between options are broken by name, ascending.
    """
    grouped_options = options.filter(col("option_price") > 0).groupBy(
        "prd_id", "option_name"
    )
    price_ranges = (
        grouped_options.agg(F.min("option_price").alias("lowest"))
        .groupBy("prd_id")
        .agg(
            count("*").alias("options"),
            min_by("option_name", struct("lowest", "option_name")).alias(
                "cheapest_option"
            ),
            F.min("lowest").alias("min_price"),
            min_by("option_name", struct(-col("lowest"), "option_name")).alias(
                "dearest_option"
            ),
            F.max("lowest").alias("max_price"),
        )
    )
    markup = col("min_price") - positive_or_null("price")
    return price_ranges.join(products, "prd_id").select(
        *price_ranges.columns, markup.alias("markup")
    )


def _build_edges_by(products: DataFrame, col_name: str) -> DataFrame:
    """Link each product to the lowest id with the same `col_name` value, keeping the edge count linear in group size."""
    non_blank_df = products.filter(~is_blank(col_name)).select(
        col_name, col("prd_id").alias("a")
    )
    duplicate_values = (
        non_blank_df.groupBy(col_name)
        .agg(F.min("a").alias("b"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    return lookup(non_blank_df, duplicate_values, [col_name]).select("a", "b")


def group_duplicate_products(products: DataFrame) -> DataFrame:
    """Group products that share a name or URL, directly or transitively.

    `group_id` is the lowest product id in the group, and `current_id` is its most recently crawled product.
    """
    components = connected_components(
        _build_edges_by(products, "name").union(_build_edges_by(products, "url"))
    )
    members = checkpoint(
        products.join(components.toDF("prd_id", "component"), "prd_id", "left").select(
            "prd_id", "crawling_date", coalesce("component", "prd_id").alias("group_id")
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        max_by("prd_id", struct("crawling_date", "prd_id")).alias("current_id"),
    )
    return lookup(members, groups, ["group_id"]).select(
        "prd_id", "group_id", "group_size", "current_id"
    )


def sample_by_hash(df: DataFrame, key_col: str, size: int, seed: int) -> DataFrame:
    """Return the `size` rows with the smallest hash of key and seed, numbered by `draw_no`.

    The sample is independent of row order and file layout, and a smaller sample is a prefix of a larger one.
    Each task keeps only its top `size` rows, so only the sample itself is ever moved to a single partition.
    """
    key_hash = sha2(concat(col(key_col).cast("string"), lit(f":{seed}")), 256)
    sample = df.withColumn("draw", key_hash).orderBy("draw").limit(size)
    return sample.withColumn("draw_no", row_number().over(Window.orderBy("draw"))).drop(
        "draw"
    )


@query
def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize products, brands, options and prices at every level of the four-level category hierarchy."""
    return summarize_categories(
        *read_tables(spark, data_dir, "products", "product_options")
    )


@query
def option_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's cheapest and most expensive option, and the cheapest's markup over the advertised price."""
    return compute_option_price_ranges(
        *read_tables(spark, data_dir, "product_options", "products")
    )


@query
def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored products that are likely duplicates, based on shared names or URLs."""
    return group_duplicate_products(read_table(spark, data_dir, "products"))


@query
def sample_products(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the stored products for spot checks."""
    sample = sample_by_hash(
        read_table(spark, data_dir, "products"), "prd_id", size, seed
    )
    return sample.select("prd_id", "draw_no", "name", "url")
