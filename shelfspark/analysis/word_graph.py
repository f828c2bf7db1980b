"""Graph analysis of the sentence word network: centrality, clustering, phrase groups and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, try_divide

from shelfspark.analysis.word_network import (
    MIN_COUNT,
    build_sentence_edges,
    build_strong_sentence_edges,
)
from shelfspark.operators.graph.base import Graph
from shelfspark.operators.graph.betweenness import betweenness
from shelfspark.operators.graph.communities import detect_communities
from shelfspark.operators.graph.components import connected_components
from shelfspark.operators.graph.measures import core_numbers, pagerank, triangle_counts
from shelfspark.operators.joins import lookup
from shelfspark.queries import query
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import read_table


def _build_sentence_graph(spark: SparkSession, data_dir: str, min_count: int) -> Graph:
    return Graph.from_edges(
        build_sentence_edges(read_table(spark, data_dir, "reviews"), min_count)
    )


def _add_group_summary(members: DataFrame, group_col: str) -> DataFrame:
    """Add the alphabetically first word (`first_word`) and the `size` of each word's group."""
    members = checkpoint(members)
    summaries = members.groupBy(group_col).agg(
        F.min("word").alias("first_word"), count("*").alias("size")
    )
    return lookup(members, summaries, [group_col])


def find_phrase_groups(reviews: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Group words into connected components over strong edges, each labelled by its alphabetically first word."""
    edges = checkpoint(build_strong_sentence_edges(reviews, min_count))
    degrees = (
        edges.select(explode(array("a", "b")).alias("word")).groupBy("word").count()
    )
    members = (
        connected_components(edges).toDF("word", "component").join(degrees, "word")
    )
    groups = _add_group_summary(members, "component").select(
        "word", "first_word", "size", "count"
    )
    return groups.toDF("word", "group_word", "group_size", "strong_links")


@query
def word_pagerank(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute weighted PageRank for each word in the sentence word network."""
    ranks = pagerank(
        _build_sentence_graph(spark, data_dir, min_count), iterations, damping
    )
    return ranks.select(col("name").alias("word"), "strength", "pagerank")


@query
def word_triangles(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute each word's triangle count and local clustering coefficient."""
    clustering = try_divide(2 * col("triangles"), col("degree") * (col("degree") - 1))
    return triangle_counts(_build_sentence_graph(spark, data_dir, min_count)).select(
        col("name").alias("word"),
        "degree",
        "triangles",
        coalesce(clustering, lit(0.0)).alias("clustering"),
    )


@query
def word_core_numbers(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute each word's k-core number, which separates the sentence word network's core from its periphery."""
    cores = core_numbers(_build_sentence_graph(spark, data_dir, min_count))
    return cores.select(col("name").alias("word"), "degree", "core")


@query
def word_phrase_groups(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Find groups of strongly associated words that form collocations."""
    return find_phrase_groups(read_table(spark, data_dir, "reviews"), min_count)


@query
def word_communities(
    spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Detect communities of topically related words in the sentence word network."""
    members = detect_communities(
        _build_sentence_graph(spark, data_dir, min_count)
    ).withColumnRenamed("name", "word")
    communities = _add_group_summary(members, "community").select(
        "word", "strength", "first_word", "size"
    )
    return communities.toDF("word", "strength", "community", "community_size")


@query
def word_betweenness(
    spark: SparkSession,
    data_dir: str,
    min_count: int = MIN_COUNT,
    absolute_error: float = 0.01,
) -> DataFrame:
    """Estimate betweenness centrality to find the words that connect topics in the sentence word network."""
    centralities = betweenness(
        _build_sentence_graph(spark, data_dir, min_count), absolute_error
    )
    return centralities.select(col("name").alias("word"), "degree", "betweenness")
