"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession

from shelfspark.concurrency import run_concurrently
from shelfspark.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A split holds about a million dictionary-encoded values. Cap rows too, since repeated values take almost no space.
PIECE_BYTES, PIECE_ROWS = 2 << 20, 1 << 18

_temporary_folders: ContextVar[list[str]] = ContextVar("temporary_folders")
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _create_default_root(spark: SparkSession) -> str:
    """Create a scratch directory in the Spark warehouse that is deleted when the application exits.

    In local mode, fall back to Spark's own per-application directory if the warehouse is not writable.
    """
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    is_local = spark.sparkContext.master.startswith("local")
    if is_local or not warehouse_dir.startswith("file:"):
        root = f"{warehouse_dir.rstrip('/')}/scratch-{uuid.uuid4().hex}"
        file_system, hadoop_path = files.resolve_path(spark, root)
        if file_system.mkdirs(hadoop_path):
            file_system.deleteOnExit(hadoop_path)
            return root
    if is_local:
        return SparkFiles.getRootDirectory()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; where that is unset, one in `spark.sql.warehouse.dir`."""
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or _create_default_root(spark)
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return a `scratch_folder` that is deleted when the enclosing `temporary_checkpoints` block exits."""
    folder = scratch_folder(spark, prefix)
    _temporary_folders.get([]).append(folder)
    return folder


def _write_and_read_back(
    rows: DataFrame, path: str, folders: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(folders) or None)
    return files.read_folders(rows.sparkSession, [path], rows.schema)


def _delete_checkpoint(spark: SparkSession, checkpoint_folder: str) -> None:
    file_system, hadoop_path = files.resolve_path(spark, checkpoint_folder)
    file_system.delete(hadoop_path, True)


def write_table(
    rows: DataFrame,
    name: str,
    output_dir: str | None = None,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Write `rows` to a new Parquet table at `output_dir/name`, partitioned by the `folders` columns, and read it back.

    Without `output_dir`, the table is written to a scratch directory. An existing table is never overwritten.
    """
    return _write_and_read_back(
        rows,
        (
            f"{output_dir}/{name}"
            if output_dir
            else scratch_folder(rows.sparkSession, name)
        ),
        folders,
    )


def checkpoint(rows: DataFrame, folders: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as a Parquet table under the scratch root, truncating their lineage.

    Unlike `DataFrame.checkpoint`, this allows column pruning and gives the optimizer an actual size rather than an
    estimate that multiplies with every join in an iterative job. With `folders`, the rows are shuffled and
    partitioned by those columns to enable partition pruning.
    """
    folder = scratch_folder(rows.sparkSession, "checkpoint")
    _temporary_folders.get([]).append(folder)
    checkpointed = _write_and_read_back(
        rows.hint("rebalance", *folders) if folders else rows, folder, folders
    )
    _checkpoint_folders[checkpointed] = folder
    return checkpointed


@contextmanager
def catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark only tracks bucketing for catalog tables. Dropping an external table leaves its files in place.
    """
    name = f"shelfspark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def checkpoint_bucketed(rows: DataFrame, column: str, buckets: int) -> DataFrame:
    """Checkpoint `rows` bucketed by `column`, so joins on that column do not shuffle the result.

    The write does not shuffle either, so each task should hold only a few distinct values of the column. Allowing a
    second concurrent file writer lets a task with a single value write its rows without first sorting by bucket.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "checkpoint")
    previous_max_writers = spark.conf.get(_OPEN_FILES_SETTING)
    _temporary_folders.get([]).append(folder)
    with catalog_name(spark) as name:
        spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_max_writers), 2))
        try:
            rows.write.bucketBy(buckets, column).saveAsTable(
                name, "parquet", path=files.qualify_path(spark, folder)
            )
        finally:
            spark.conf.set(_OPEN_FILES_SETTING, previous_max_writers)
        checkpointed = spark.table(name)
    _checkpoint_folders[checkpointed] = folder
    return checkpointed


def _get_small_split_session(spark: SparkSession) -> SparkSession:
    """Return a session that caps input splits at `PIECE_BYTES`, cloning `spark` if necessary."""
    if (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        > PIECE_BYTES
    ):
        spark = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
        spark.conf.set("spark.sql.files.maxPartitionBytes", PIECE_BYTES)
        spark.conf.set("spark.sql.files.openCostInBytes", PIECE_BYTES)
    return spark


def checkpoint_with_small_splits(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` with small input splits, for data that expands to many times its size on disk.

    Split size is a session setting, so the result may be bound to a clone of the original session.
    """
    folder = scratch_folder(rows.sparkSession, "checkpoint")
    _temporary_folders.get([]).append(folder)
    # Splits contain whole row groups, so row groups must be smaller than the split size.
    rows.write.option("parquet.block.size", PIECE_BYTES // 2).option(
        "maxRecordsPerFile", PIECE_ROWS
    ).parquet(folder)
    checkpointed = files.read_folders(
        _get_small_split_session(rows.sparkSession), [folder], rows.schema
    )
    _checkpoint_folders[checkpointed] = folder
    return checkpointed


def rebind_to_session(checkpointed: DataFrame, spark: SparkSession) -> DataFrame:
    """Re-read a `checkpoint` result in another session, so it is planned with that session's settings."""
    return files.read_folders(
        spark, [_checkpoint_folders[checkpointed]], checkpointed.schema
    )


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files of `checkpoint` results that a later iteration has superseded."""
    for checkpointed in checkpoints:
        _delete_checkpoint(
            checkpointed.sparkSession, _checkpoint_folders.pop(checkpointed)
        )


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(checkpoint, df) for df in dfs]
    )


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, tuple]:
    """Checkpoint `rows` and return the result with aggregate metrics, such as a convergence check."""
    checkpointed = checkpoint(rows)
    return checkpointed, tuple(checkpointed.agg(*metrics).first())


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete all checkpoints created in the block on exit. Results must be written before the block ends."""
    folders: list[str] = []
    token = _temporary_folders.set(folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in folders:
            _delete_checkpoint(spark, folder)
