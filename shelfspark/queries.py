"""Registry of named queries, with reference SQL for some of them.

A query is a function of `(spark, data_dir)` that reads the tables in that directory and returns a DataFrame. It
never modifies its inputs: all output goes to `output_dir`, or to a scratch directory if none is given.
"""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PACKAGES = ("analysis", "crawl", "extract", "models", "plans", "streaming")
_USES_DIRECTIVE = "-- uses:"
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register `function` under its name so the CLI can run it."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE_DIR / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the package's SQL files (DuckDB dialect), keyed by file stem."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def load_sql(name: str) -> str:
    """Load the SQL statement `name`, inlining the dependencies in its `-- uses:` header as CTEs."""
    sql = find_sql_files()[name].read_text(encoding="utf-8")
    header, _, body = sql.partition("\n")
    if not header.startswith(_USES_DIRECTIVE):
        return sql
    dependencies = [
        dep.strip() for dep in header.removeprefix(_USES_DIRECTIVE).split(",")
    ]
    ctes = ",\n".join(f"{dep} AS (\n{load_sql(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})\n"
