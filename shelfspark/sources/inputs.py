"""Read crawl captures and stored tables with their declared schemas."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfspark.sources import files
from shelfspark.sources.schemas import SCHEMAS, TABLE_KEYS
from shelfspark.sources.versioned import VersionedTable


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the plain Parquet table `name` in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `path` with the schema declared for the table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `name` as a versioned warehouse table if one exists, otherwise as plain Parquet."""
    table = VersionedTable(
        spark, f"{data_dir}/{name}", SCHEMAS[name], TABLE_KEYS.get(name, ())
    )
    return (
        table.read()
        if table.exists()
        else read_path(spark, table_path(data_dir, name), name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def derive_run_id(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Derive a run ID from file fingerprints, so unchanged input resumes its run and changed input starts a new one."""
    paths = [
        path
        for name in names
        for path in (f"{data_dir}/{name}", table_path(data_dir, name))
    ]
    fingerprints = [
        files.fingerprint(spark, path) for path in paths if files.exists(spark, path)
    ]
    return hashlib.sha256("\n".join(fingerprints).encode()).hexdigest()[:16]


def check_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise `SchemaMismatchError` unless the tables' files have all declared columns with the declared types.

    Without this check, reading with the declared schema would silently return nulls for a missing column.
    """
    errors = []
    for name in names:
        table = VersionedTable(spark, f"{data_dir}/{name}")
        rows = (
            table.read()
            if table.exists()
            else spark.read.parquet(table_path(data_dir, name))
        )
        actual_types = dict(rows.dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected = field.dataType.simpleString()
            if actual_types.get(field.name) != expected:
                errors.append(
                    f"{name}.{field.name} should be {expected}, is {actual_types.get(field.name, 'absent')}"
                )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
