"""State persisted across micro-batches for deduplication and running totals.

State tables are partitioned by time period, and each batch reads only the partitions that its rows fall in.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from shelfspark.operators.merge import filter_new_rows
from shelfspark.scratch import checkpoint
from shelfspark.sources.versioned import VersionedTable
from shelfspark.sources.warehouse import Warehouse

# Each batch adds a directory to a table. Compact this many same-tier directories into one to keep reads fast.
MERGE_FAN_IN = 8


def build_period_expr(time_col: str, days: int = 1) -> str:
    """Build a SQL expression that maps a date or timestamp column to a period number, with `days` days per period."""
    return f"floor(unix_date(cast({time_col} AS date)) / {days})"


def collect_periods(rows: DataFrame, table: VersionedTable) -> set[int]:
    """Collect the table's distinct partition values for `rows`. The result size is bounded by the date range."""
    return set(rows.agg(collect_set(expr(table.period))).first()[0])


def tidy(*tables: VersionedTable) -> None:
    """Compact each table's small appends. Compaction is tiered, so older rows are rewritten less often."""
    for table in tables:
        table.merge_additions(MERGE_FAN_IN)


def save(table: VersionedTable, rows: DataFrame, label: str) -> None:
    """Append a batch's rows without rewriting existing data, then compact the table with `tidy`."""
    table.append(rows, label)
    tidy(table)


def save_rejects(
    warehouse: Warehouse, name: str, rejects: DataFrame, label: str
) -> None:
    """Quarantine a batch's rejected records, using the reject index to skip duplicates."""
    warehouse.reject_index(name).build().insert_ignore(rejects, label)
    tidy(warehouse.rejects(name))


def deduplicate_across_batches(
    rows: DataFrame, state_table: VersionedTable, key: str, label: str
) -> DataFrame:
    """Return the distinct rows whose `key` was not in an earlier batch, and record them in `state_table`.

    Rows with the same key must be identical, so that duplicates fall in the same partition.
    """
    if not state_table.has(label):
        rows = checkpoint(rows.distinct())
        save(
            state_table,
            filter_new_rows(
                rows,
                state_table.read(periods=collect_periods(rows, state_table)),
                [key],
            ),
            label,
        )
    return state_table.written(label)


def add_to_totals(
    totals: VersionedTable, counts: DataFrame, label: str, **derived_cols: Column
) -> None:
    """Add a batch's `counts` to the running `totals` by key, and recompute `derived_cols` for the updated rows."""
    existing_df = totals.read(periods=collect_periods(counts, totals)).join(
        counts, totals.key, "left_semi"
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in counts.columns if name not in totals.key
    ]
    updated_df = (
        counts.union(existing_df.select(*counts.columns))
        .groupBy(*totals.key)
        .agg(*sum_exprs)
    )
    save(totals, updated_df.withColumns(derived_cols), label)
