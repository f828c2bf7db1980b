"""Extract leaf categories from the shop's menu and derive work list items from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from shelfspark.functions.text import (
    regexp_extract_or_null,
    null_to_empty,
    remove_digits,
)
from shelfspark.operators.joins import lookup
from shelfspark.operators.merge import (
    first_per_key,
    last_per_key,
    filter_new_rows,
    with_surrogate_keys,
)
from shelfspark.operators.trees import resolve_tree, with_leaf_flags
from shelfspark.queries import query
from shelfspark.sources.inputs import read_table
from shelfspark.sources.warehouse import Warehouse, new_run_id

MENU_LEVELS = 3
PRODUCT_SETS = ("model", "checkout")

_CATEGORY_URL_PATTERN = r"/category/([0-9]+)\?catId=([0-9]+)\z"


def extract_menu_leaves(menu_nodes: DataFrame, levels: int = MENU_LEVELS) -> DataFrame:
    """Return the leaf nodes down to depth `levels`, deduplicated by name to keep the most recently visited.

    Labels have a product count appended, so names are derived by removing the digits.
    """
    level_nodes = reachable_nodes = menu_nodes.filter(col("parent_id").isNull()).select(
        "node_id", lit(1).alias("level")
    )
    for depth in range(2, levels + 1):
        parents = level_nodes.select(col("node_id").alias("parent_id"))
        children = lookup(menu_nodes, parents, ["parent_id"], "left_semi")
        level_nodes = children.select("node_id", lit(depth).alias("level"))
        reachable_nodes = reachable_nodes.union(level_nodes)
    leaves = (
        with_leaf_flags(menu_nodes)
        .filter(col("is_leaf") & col("label").isNotNull())
        .join(reachable_nodes, "node_id")
        .select(
            remove_digits("label").alias("name"), "url", "node_id", "level", "visit_no"
        )
    )
    return last_per_key(
        leaves, ["name"], ["visit_no", "node_id"], count("*").alias("leaves")
    ).drop("visit_no")


def _get_target_categories(menu_nodes: DataFrame) -> DataFrame:
    categories = extract_menu_leaves(menu_nodes).select(
        "node_id",
        col("name").alias("ctg_fullname"),
        regexp_extract_or_null("url", _CATEGORY_URL_PATTERN, 1).alias("ctg_param1"),
        regexp_extract_or_null("url", _CATEGORY_URL_PATTERN, 2).alias("ctg_param2"),
    )
    return first_per_key(
        categories.dropna(subset="ctg_param2"), ["ctg_param2"], ["node_id"]
    ).drop("node_id")


def _get_existing_categories(work_list: DataFrame) -> DataFrame:
    """Return the ID and directory name of each `ctg_param2` with an unambiguous ID, for new items to reuse."""
    has_single_url_param = (F.min("ctg_param2") == F.max("ctg_param2")) & (
        count("ctg_param2") == count("*")
    )
    categories = work_list.groupBy("ctg_id").agg(
        when(has_single_url_param, F.min("ctg_param2")).alias("ctg_param2"),
        F.min("ctg_name_eng").alias("ctg_name_eng"),
    )
    return first_per_key(
        categories.dropna(subset="ctg_param2"), ["ctg_param2"], ["ctg_id"]
    )


def find_missing_work_items(
    menu_nodes: DataFrame,
    work_list: DataFrame,
    product_sets: Sequence[str] = PRODUCT_SETS,
) -> DataFrame:
    """Return a pending item for each (leaf category, product set) pair missing from the work list.

    A category already listed with another product set keeps its ID; the others get new surrogate keys.
    """
    existing_categories = _get_existing_categories(work_list).withColumnRenamed(
        "ctg_id", "known_id"
    )
    categories = with_surrogate_keys(
        _get_target_categories(menu_nodes), "ctg_id", ["ctg_param2"], work_list
    )
    candidate_items = (
        categories.join(existing_categories, "ctg_param2", "left")
        .withColumns({"ctg_id": coalesce("known_id", "ctg_id"), "is_done": lit(False)})
        .withColumn("product_set", explode(lit(list(product_sets))))
    )
    return filter_new_rows(
        candidate_items, work_list, ["ctg_param2", "product_set"]
    ).select(*work_list.columns)


def extend_work_list(
    menu_nodes: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Append the missing items to the warehouse's work list and return them."""
    work_list = warehouse.table("work_list")
    work_list.append(find_missing_work_items(menu_nodes, work_list.read()), run_id)
    return work_list.written(run_id)


@query
def category_menu_leaves(
    spark: SparkSession, data_dir: str, levels: int = MENU_LEVELS
) -> DataFrame:
    """Return the URL for each leaf category name, down to menu depth `levels` (three by default)."""
    return extract_menu_leaves(read_table(spark, data_dir, "menu_nodes"), levels)


@query
def category_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu node's root, level, full path and leaf count at any depth, flagging cycles."""
    menu_nodes = read_table(spark, data_dir, "menu_nodes")
    return resolve_tree(
        menu_nodes.withColumn("name", null_to_empty(remove_digits("label"))), ">"
    )


@query
def work_list_from_menu(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append missing leaf categories from the menu to a copy of the work list and return the new items."""
    run_id = run_id or new_run_id()
    warehouse = Warehouse.imported(spark, data_dir, "work_list", root=output_dir)
    new_items = extend_work_list(
        read_table(spark, data_dir, "menu_nodes"), warehouse, run_id
    )
    return new_items.select(
        "ctg_param2", "product_set", "ctg_param1", "ctg_fullname", "is_done"
    )
