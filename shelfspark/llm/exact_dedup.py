"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)

from shelfspark.llm.documents import read_corpus_table, drop_flagged_documents
from shelfspark.operators.joins import BloomFilter, join_in_place, lookup
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.scratch import checkpoint, checkpoint_with_metrics

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from the text."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _add_content_hash(
    documents: DataFrame, normalise: Normaliser, hash_bytes: int
) -> DataFrame:
    text = coalesce("text", lit(""))
    return (
        documents.select(
            "doc_id", length(text).alias("n_chars"), normalise(text).alias("content")
        )
        .withColumn("sha256", unhex(sha2("content", 256)))
        .withColumn("hash", substring("sha256", 1, hash_bytes))
    )


def _group_by_content(hashed: DataFrame) -> DataFrame:
    """Group by hash and content. Partial aggregation means each task shuffles only one copy of each text."""
    keep_order = struct(col("doc_id").isNull(), -col("n_chars"), "doc_id")
    return hashed.groupBy("hash", "content").agg(
        min_by("doc_id", keep_order).alias("keep_id"), count("*").alias("group_size")
    )


def exact_copies(
    documents: DataFrame,
    normalise: Normaliser = without_white_space,
    hash_bytes: int = 16,
) -> DataFrame:
    """Assign each row to a duplicate group, returning `doc_id`, `keep_id`, `group_size`, `kept` and `sha256`.

    Texts are duplicates if `normalise` yields the same bytes, whose digest is `sha256`. The row with the longest
    original text is kept, with ties broken by the smallest id. The first `hash_bytes` bytes of the digest identify
    candidate duplicates. Only their texts are reread and compared, so the result is exact even if hashes collide.

    Null, empty and blank texts are equal, and texts are compared in full regardless of length. Duplicate rows are each
    counted and get the same result. A row with a null id is kept only if all ids in its group are null. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", "text")
    hashed = checkpoint(
        _add_content_hash(repartition_small_input(texts), normalise, hash_bytes).drop(
            "content", "n_chars"
        )
    )
    duplicate_hashes = checkpoint(
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    candidate_filter = BloomFilter(
        lookup(hashed, duplicate_hashes, ["hash"], "left_semi"), ["doc_id"]
    )
    if candidate_filter.is_full():
        candidates = join_in_place(
            _add_content_hash(texts, normalise, hash_bytes),
            duplicate_hashes,
            ["hash"],
            "left_semi",
        )
    else:
        candidates = _add_content_hash(
            candidate_filter.passing(texts), normalise, hash_bytes
        )

    per_hash = (
        _group_by_content(candidates)
        .groupBy("hash")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.min("group_size").alias("group_size"),
            (count("*") > 1).alias("collides"),
        )
    )
    groups, (has_collisions,) = checkpoint_with_metrics(per_hash, bool_or("collides"))
    assignments = lookup(hashed, groups, ["hash"], "left").filter(
        ~col("collides").eqNullSafe(True)
    )
    if has_collisions:
        collisions = checkpoint(
            lookup(candidates, groups.filter("collides"), ["hash"], "left_semi")
        )
        resolved_collisions = lookup(
            collisions, _group_by_content(collisions), ["hash", "content"]
        )
        assignments = assignments.unionByName(
            resolved_collisions, allowMissingColumns=True
        )

    keep_id = coalesce("keep_id", "doc_id")
    return assignments.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "sha256",
    )


def drop_exact_copies(
    documents: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Deduplicate documents, keeping one full row per `exact_copies` group: the longest text, then the smallest id.

    Null ids sort last. Rows that share an id are duplicates only if their normalised texts match.
    """
    return drop_flagged_documents(
        documents, lambda texts: exact_copies(texts, normalise).filter(~col("kept"))
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its duplicate group, ignoring whitespace differences."""
    assignments = exact_copies(read_corpus_table(spark, data_dir, "documents"))
    return assignments.withColumn("text_sha256", lower(F.hex("sha256"))).drop("sha256")
