"""Fuzzy matching for crawled product names with no exact match, to distinguish new products from spelling variants.

Names are lowercased, stripped of whitespace and compared by their sets of character trigrams. Each normalized name is
compared only once, so duplicates and variants in spacing or case do not increase the search space.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    regexp_extract_all,
    translate,
    when,
)

from shelfspark.analysis.listings import extract_listing_entries
from shelfspark.extract.pages import parse_pages
from shelfspark.extract.product_pages import (
    REQUIRED_PRODUCT_SELECTORS,
    product_rejection_reason,
)
from shelfspark.extract.review_pages import REVIEW_PAGE
from shelfspark.functions.markup import first_text
from shelfspark.functions.text import WHITESPACE, is_blank
from shelfspark.operators.joins import lookup
from shelfspark.operators.merge import first_per_key, filter_new_rows
from shelfspark.operators.similarity import jaccard_similarity_join
from shelfspark.operators.sizing import with_costly_column
from shelfspark.queries import query
from shelfspark.scratch import checkpoint, write_table
from shelfspark.sources.inputs import read_tables

MIN_SIMILARITY = 0.5


def normalize_name(name: Column | str) -> Column:
    """Lowercase the name and remove spaces, tabs and line breaks."""
    return translate(lower(name), WHITESPACE, "")


def char_trigrams(text: Column | str) -> Column:
    """Return all substrings of three consecutive code points."""
    return regexp_extract_all(text, lit("(?s)(?=(...))."), 1)


def extract_page_product_names(pages: DataFrame) -> DataFrame:
    """Extract the product `name` and `url` from valid product pages and from review pages that have a name."""
    selectors = {**REQUIRED_PRODUCT_SELECTORS, "reviewed": REVIEW_PAGE["product"]}
    product_page_name = when(
        product_rejection_reason().isNull(), first_text("page.name")
    )
    name = when(col("kind") == "review", first_text("page.reviewed")).otherwise(
        product_page_name
    )
    parsed = parse_pages(pages.filter(col("kind").isin("product", "review")), selectors)
    return (
        with_costly_column(parsed, "name", name)
        .select("name", "url")
        .filter(~is_blank("name"))
    )


def get_crawled_names(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each distinct `name` from `extract_page_product_names` and the price-comparison listings."""
    titles = (
        extract_listing_entries(responses).select("title").filter(~is_blank("title"))
    )
    return extract_page_product_names(pages).select("name").union(titles).distinct()


def name_candidates(
    names: DataFrame, products: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Match the distinct `names` to all products (`prd_id`, `stored_name`) with `similarity` >= `min_similarity`."""
    query_names = names.select("name", normalize_name("name").alias("left_id"))
    catalog = products.select(
        "prd_id",
        col("name").alias("stored_name"),
        normalize_name("name").alias("right_id"),
    )
    left, right = (
        df.select(col(key_col).alias("set_id"))
        .distinct()
        .withColumn("tokens", char_trigrams("set_id"))
        for df, key_col in ((query_names, "left_id"), (catalog, "right_id"))
    )
    similar_pairs = checkpoint(
        jaccard_similarity_join(
            left, right, Fraction(min_similarity).limit_denominator()
        )
    )
    name_matches = checkpoint(lookup(query_names, similar_pairs, ["left_id"]))
    return lookup(catalog, name_matches, ["right_id"]).select(
        "name", "prd_id", "stored_name", "similarity"
    )


def select_best_candidates(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each name's candidate count and most similar candidate, breaking ties by lowest product id."""
    best = first_per_key(
        candidates,
        ["name"],
        [-col("similarity"), "prd_id"],
        count("*").alias("candidates"),
    )
    matched = names.join(best, "name", "left").fillna({"candidates": 0})
    return matched.select("name", "candidates", "prd_id", "stored_name", "similarity")


@query
def unknown_name_matches(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = MIN_SIMILARITY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write fuzzy match candidates for crawled names missing from the catalog, and return the best match for each."""
    pages, responses, products = read_tables(
        spark, data_dir, "shop_pages", "listing_responses", "products"
    )
    unmatched_names = checkpoint(
        filter_new_rows(get_crawled_names(pages, responses), products, ["name"])
    )
    candidates = write_table(
        name_candidates(unmatched_names, products, min_similarity),
        "name_candidates",
        output_dir,
    )
    return select_best_candidates(unmatched_names, candidates)
