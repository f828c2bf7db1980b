"""Utilities for reading, sampling and filtering document tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from shelfspark.operators.joins import sparse_join
from shelfspark.operators.sizing import repartition_small_input
from shelfspark.scratch import checkpoint
from shelfspark.sources.inputs import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

# Oversample by this factor so that enough distinct rows remain when most rows are duplicates.
_OVERSAMPLING_FACTOR = 8


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet table `table_name` from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python UDFs: null becomes an empty string and invalid UTF-8 the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def configure_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes.

    With long texts, Spark's default batch size costs each task hundreds of megabytes of off-heap memory. The limit can
    only be set for the whole session, so a user-configured value is left unchanged.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def repartition_for_python(df: DataFrame) -> DataFrame:
    """Prepare `df` for Python UDFs by configuring small Arrow batches and repartitioning to use all cores."""
    configure_small_arrow_batches(df.sparkSession)
    return repartition_small_input(df)


def seeded_random_columns(seed: int, num_columns: int) -> list[Column]:
    """Derive up to eight unsigned 32-bit columns from the SHA-256 of 'seed:doc_id'. A null id is treated as ''."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(num_columns)
    ]


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of `df`, with names quoted to handle special characters."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def _has_unique_ids(documents: DataFrame) -> bool:
    is_null_or_duplicate = col("doc_id").isNull() | (col("count") > 1)
    return (
        not documents.groupBy("doc_id")
        .count()
        .agg(bool_or(is_null_or_duplicate))
        .first()[0]
    )


def _assign_surrogate_ids(documents: DataFrame) -> DataFrame:
    """Wrap each record in a `row` struct with a unique `doc_id`. The partition id limits sort skew from duplicates."""
    sort_key = struct(
        col("doc_id").isNull(), "doc_id", xxhash64("text"), spark_partition_id()
    )
    sorted_rows = documents.select(
        sort_key.alias("order"), struct("*").alias("row")
    ).orderBy("order")
    return checkpoint(
        sorted_rows.select(monotonically_increasing_id().alias("doc_id"), "row")
    )


def drop_flagged_documents(
    documents: DataFrame, find_flagged: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Drop the documents whose `doc_id` is returned by `find_flagged`, which receives a DataFrame of ids and texts.

    All columns are preserved and each row is evaluated individually. If any id is null or duplicated, `find_flagged`
    receives surrogate ids in the original id order, nulls last. Otherwise the retained texts are not shuffled.
    """

    def drop_flagged(df: DataFrame, text_col: str) -> DataFrame:
        flagged_ids = checkpoint(
            find_flagged(df.select("doc_id", text_col)).select("doc_id")
        )
        return sparse_join(df, flagged_ids, ["doc_id"], "left_anti")

    if _has_unique_ids(documents):
        return drop_flagged(documents, "text").select(*all_columns(documents))
    return drop_flagged(_assign_surrogate_ids(documents), "row.text").select("row.*")


def sample_distinct_rows(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows, independent of partitioning. The sampling hash is added as `draw`."""
    fraction = min(1.0, _OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1))
    hashed = df.withColumn("draw", shiftrightunsigned(xxhash64(*df.columns), 2))
    lowest_hashes = (
        hashed.select("draw")
        .filter(col("draw") <= int(fraction * 2**62))
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
    )
    return hashed.filter(
        col("draw") <= lowest_hashes.agg(F.max("draw")).scalar()
    ).distinct()
