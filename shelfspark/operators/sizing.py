"""Table size estimates, and the broadcast and partitioning decisions based on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

_MIN_BYTES_PER_TASK = 32 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: measured for files and checkpoints, and derived from those otherwise."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def estimate_scan_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks Spark would use to scan files of the same size as `rows`."""
    size = estimate_size_bytes(rows)
    conf = _get_sql_conf(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        size // conf.filesMaxPartitionBytes() + 1,
        min(size // conf.filesOpenCostInBytes() + 1, cores),
    )


def estimate_source_splits(rows: DataFrame) -> int:
    """Estimate the number of input splits across the source tables of `rows`, ignoring sources of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    conf = _get_sql_conf(rows)
    sizes = [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
    return sum(
        size // conf.filesMaxPartitionBytes() + 1
        for size in sizes
        if size < conf.defaultSizeInBytes()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores ahead of expensive per-row work.

    Spark does not split files finer than `spark.sql.files.openCostInBytes`. An input with at least that much data
    per core is already scanned in parallel, and is returned unchanged to avoid a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    source_bytes = int(
        rows._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    if source_bytes >= cores * _get_sql_conf(rows).filesOpenCostInBytes():
        return rows
    return rows.repartition(min(cores, source_bytes // _MIN_BYTES_PER_TASK + 1))


def with_costly_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines an ordinary column's expression into each filter, but the optimizer does not push a
    filter below the generator that produces the column.
    """
    return rows.withColumn(name, explode(array(value)))
