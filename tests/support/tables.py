"""Helpers for reading, writing and comparing small tables as lists of dicts."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.sources.schemas import SCHEMAS


class LazyTables(dict):
    """Mapping of table name to rows, loaded from a directory of Parquet tables on first access."""

    def __init__(self, data_dir: Path | str):
        super().__init__()
        self.folder = data_dir

    def __missing__(self, name: str) -> list[dict]:
        return self.setdefault(
            name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        )


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a table name or DDL string; missing values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: list) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: list) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def collect_dicts(result: DataFrame | list[dict]) -> list[dict]:
    return (
        [row.asDict(recursive=True) for row in result.collect()]
        if isinstance(result, DataFrame)
        else result
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or repr(
            actual
        ) == repr(expected)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual, expected = collect_dicts(actual), collect_dicts(expected)
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> tuple:
        exact_key = repr(
            [value for name, value in sorted(row.items()) if name not in float_columns]
        )
        return exact_key, [
            (row[name] is not None, row[name]) for name in sorted(float_columns)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
