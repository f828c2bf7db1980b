"""File operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Write the _SUCCESS marker even if the cluster disables it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted file and directory names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    if not len(statuses):
        return []
    # Fetch the whole listing as one string to avoid several Py4J round trips per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    parent = statuses[0].getPath().getParent().toString().rstrip("/")
    return sorted(f",{joined_paths}".split(f",{parent}/")[1:])


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint that changes when the file or directory at `path` is replaced or appended to."""
    file_system, hadoop_path = resolve_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    status = file_system.getFileStatus(hadoop_path)
    return f"{status.getPath()} {summary.getFileCount()} {summary.getLength()} {status.getModificationTime()}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_folder(rows: DataFrame, folder: str, subfolders: str | None = None) -> None:
    """Write Parquet files to a new directory with a `_SUCCESS` marker, optionally partitioned by `subfolders`."""
    rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(folder, partitionBy=subfolders)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed `write_folder` call."""
    return exists(spark, f"{folder}/_SUCCESS")


def read_folders(
    spark: SparkSession, folders: list[str], schema: StructType | str | None
) -> DataFrame:
    """Read Parquet directories. If `folders` is empty, return an empty DataFrame, which requires a `schema`."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)


@contextmanager
def safety_copy(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Back up `rows` to a new directory under `parent` and yield the backup. Delete it only if the block succeeds."""
    spark = rows.sparkSession
    folder = f"{parent}/{uuid.uuid4().hex}"
    write_folder(rows, folder)
    yield read_folders(spark, [folder], rows.schema)
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)
