"""Load pages whose product name has changed spelling, without creating duplicate products.

Products are matched by exact name, so a new spelling would split a product's history and cause its reviews to be
rejected. This module first fuzzy-matches each unknown name against the stored names. Confident matches are saved as
aliases in `respellings`, and all later loads and streams resolve them to the stored name, which never changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    regexp_extract_all,
    when,
)

from shelfspark.analysis.name_matching import (
    MIN_SIMILARITY,
    name_candidates,
    extract_page_product_names,
)
from shelfspark.operators.joins import build_key_filter, lookup
from shelfspark.operators.merge import first_per_key, filter_new_rows
from shelfspark.plans.product_load import DETAIL_TABLES, load_product_details
from shelfspark.plans.review_load import load_reviews
from shelfspark.plans.stored_keys import respellings
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, temporary_checkpoints
from shelfspark.sources.inputs import read_path, table_path
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse, new_run_id

# Matches at or above this similarity do not need a shared URL as confirmation.
HIGH_CONFIDENCE_SIMILARITY = 0.9

SAME_ADDRESS = "same_address"
CLOSE = "close"
AMBIGUOUS = "ambiguous"
NEW = "new"


def name_verdicts(warehouse: Warehouse) -> VersionedTable:
    """Return the audit table recording how each run classified unknown names, for manual review."""
    schema = "name string, pages bigint, verdict string, prd_id bigint, stored_name string, similarity double"
    return warehouse.side_table("name_verdicts", schema)


def _extract_numbers(column_name: str) -> Column:
    return regexp_extract_all(column_name, lit("[0-9]+"), 0)


def classify_name_matches(
    page_counts: DataFrame,
    products: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    sure_similarity: float = HIGH_CONFIDENCE_SIMILARITY,
) -> DataFrame:
    """Classify each unknown name by how well it matches the stored product names.

    `page_counts` has one row per `name` and `url`, with the count in `pages`. Returns each `name` with its total
    `pages`, the best-matching `stored_name` and its `prd_id`, their `similarity`, and a `verdict`:

    - 'same_address': a stored product has a similar name and the same URL as one of the pages.
    - 'close': exactly one stored name reaches `sure_similarity` and has the same numbers, which distinguish sizes
      and models.
    - 'ambiguous': multiple stored names meet the 'close' criteria.
    - 'new': no stored name meets them. The last three columns are null if none reaches `min_similarity`.
    """
    if not min_similarity <= sure_similarity:
        raise ValueError(
            f"sure_similarity must be at least min_similarity, {min_similarity}, not {sure_similarity}"
        )
    names = page_counts.groupBy("name").agg(F.sum("pages").alias("pages"))
    candidates = checkpoint(name_candidates(names, products, min_similarity))
    candidate_urls = checkpoint(
        build_key_filter(candidates, ["prd_id"])(products.select("prd_id", "url"))
    )
    candidates_with_pages = lookup(candidates, candidate_urls, ["prd_id"]).join(
        page_counts, ["name", "url"], "left"
    )
    is_close = (col("similarity") >= sure_similarity) & (
        _extract_numbers("name") == _extract_numbers("stored_name")
    )
    name_pairs = candidates_with_pages.groupBy("name", "stored_name", "similarity").agg(
        F.min("prd_id").alias("prd_id"),
        bool_or(col("pages").isNotNull()).alias("shares_address"),
    )
    match_order = [~col("shares_address"), ~is_close, -col("similarity"), "prd_id"]
    best_matches = first_per_key(
        name_pairs, ["name"], match_order, count_if(is_close).alias("close_names")
    )
    verdict = (
        when(col("shares_address"), SAME_ADDRESS)
        .when(col("close_names") == 1, CLOSE)
        .when(col("close_names") > 1, AMBIGUOUS)
        .otherwise(NEW)
    )
    match_results = names.join(best_matches, "name", "left")
    return match_results.select(
        "name", "pages", verdict.alias("verdict"), "prd_id", "stored_name", "similarity"
    )


def learn_name_aliases(
    pages: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    min_similarity: float = MIN_SIMILARITY,
    sure_similarity: float = HIGH_CONFIDENCE_SIMILARITY,
) -> DataFrame:
    """Classify unknown names on product and review pages, save confident matches as aliases, and return the verdicts.

    Stored names and known aliases are skipped. Call this before loading the pages, and never while a load is
    incomplete. Verdicts are written first, so a resumed run reuses them regardless of what has been stored since.
    """
    verdicts = name_verdicts(warehouse)
    alias_table = respellings(warehouse)
    if not verdicts.has(run_id):
        with temporary_checkpoints(warehouse.spark):
            products = checkpoint(
                warehouse.table("products").read().select("prd_id", "name", "url")
            )
            page_counts = checkpoint(
                extract_page_product_names(pages)
                .groupBy("name", "url")
                .agg(count("*").alias("pages"))
            )
            known_names = products.select("name").union(
                alias_table.covering(page_counts).select("name")
            )
            unknown_names = checkpoint(
                filter_new_rows(page_counts, known_names, ["name"])
            )
            verdicts.append(
                classify_name_matches(
                    unknown_names, products, min_similarity, sure_similarity
                ),
                run_id,
            )
    alias_table.append(
        verdicts.written(run_id).filter(col("verdict").isin(SAME_ADDRESS, CLOSE)),
        run_id,
    )
    alias_table.tidy()
    return verdicts.written(run_id)


@query
def respelled_name_load(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = MIN_SIMILARITY,
    sure_similarity: float = HIGH_CONFIDENCE_SIMILARITY,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load product and review pages, resolving name variants to stored products, and return each name's verdict."""
    run_id = run_id or new_run_id()
    pages_path = table_path(data_dir, "shop_pages")
    warehouse = Warehouse.imported(
        spark, data_dir, "products", "reviews", *DETAIL_TABLES, root=output_dir
    )
    pages = read_path(spark, pages_path, "shop_pages")
    verdicts = learn_name_aliases(
        pages, warehouse, run_id, min_similarity, sure_similarity
    )
    load_product_details(pages_path, warehouse, run_id)
    load_reviews(pages_path, warehouse, run_id)
    return verdicts
