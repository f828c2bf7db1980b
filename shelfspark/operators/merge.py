"""Set-based equivalents of database upsert, insert-ignore and auto-increment operations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

ID_BUCKETS = 4096


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"), *aggregates
    )
    columns = [
        name if name in keys else col("_row")[name].alias(name) for name in rows.columns
    ]
    return aggregated.select(*columns, *aggregated.columns[len(keys) + 1 :])


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ascending `order_by`, followed by `aggregates` over all of the key's rows.

    Uses an aggregation rather than a window, so each task reduces a hot key to one row before the shuffle.
    """
    return _select_per_key(min_by, rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ascending `order_by`; otherwise the same as `first_per_key`."""
    return _select_per_key(max_by, rows, keys, order_by, aggregates)


def filter_new_rows(
    candidates: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the candidates whose keys are not in `existing`: the rows that an insert-ignore would add."""
    return candidates.join(
        existing.select(*keys).distinct(), list(keys), "left_anti"
    ).select(*candidates.columns)


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `updates` into `existing`, replacing rows with matching keys and inserting the rest."""
    unchanged = existing.join(updates.select(*keys), list(keys), "left_anti")
    return unchanged.select(*existing.columns).union(updates.select(*existing.columns))


def with_unique_ids(rows: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Add a unique positive ID to each row as `id_col`. `keys` must uniquely identify the rows.

    Rows are hashed into buckets that are numbered independently and interleaved, so no single task processes all rows
    and a retried task produces the same IDs. The IDs are not consecutive.
    """
    bucketed = rows.withColumn("_lane", pmod(xxhash64(*keys), lit(ID_BUCKETS)))
    row_number = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint")
    )
    return bucketed.withColumn(
        id_col, (row_number - 1) * ID_BUCKETS + col("_lane") + 1
    ).drop("_lane")


def with_surrogate_keys(
    rows: DataFrame, id_col: str, keys: Sequence[str], existing: DataFrame | int
) -> DataFrame:
    """Apply `with_unique_ids`, offset by the maximum of `existing[id_col]`. Pass that maximum as an int if known."""
    max_id = (
        existing
        if isinstance(existing, int)
        else existing.agg(greatest(F.max(id_col), lit(0))).scalar()
    )
    return with_unique_ids(rows, id_col, keys).withColumn(id_col, col(id_col) + max_id)
