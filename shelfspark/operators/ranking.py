"""Exact ranks, medians and lag/lead values for groups of any size.

A window over a whole group, like Spark's built-in `median`, processes the group in a single task. These operators split
a group into ordered ranges, process each range separately, and combine them using one summary row per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    log1p,
    max_by,
    min_by,
    pmod,
    signum,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfspark.operators.sizing import get_shuffle_partitions
from shelfspark.scratch import checkpoint

# Log-scale bands have a relative width of about 1/4096; all 64-bit integers fall into fewer than 360,000 bands.
_BANDS_PER_FACTOR_E = 4096


def _sum_before(column: str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the first `places` rows of each group by `order`, with their 1-based rank as `place`.

    Spark applies the row number limit in every task before the shuffle, so each task shuffles at most
    `places` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= places)


def with_contiguous_index(
    rows: DataFrame, name: str, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Add the column `name`, a contiguous 0-based index within each group, in an arbitrary but deterministic order.

    Keys must not be null, and rows with the same `id_cols` values must be interchangeable.
    """
    salted_keys = [*keys, "_lane"]
    salted = rows.withColumn(
        "_lane",
        pmod(xxhash64(*id_cols), lit(2 * get_shuffle_partitions(rows.sparkSession))),
    )
    sizes = salted.groupBy(*salted_keys).agg(count("*").alias("_size"))
    offsets = sizes.select(
        *salted_keys,
        _sum_before("_size", Window.partitionBy(*keys).orderBy("_lane")).alias(
            "_offset"
        ),
    )
    index = (
        offsets["_offset"]
        + F.row_number().over(Window.partitionBy(*salted_keys).orderBy(*id_cols))
        - 1
    )
    return salted.join(offsets, salted_keys).select(
        *[salted[c] for c in rows.drop(name).columns], index.alias(name)
    )


def value_ranks(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct numeric value, with counts of equal values (`ties`), smaller values
    (`below`) and all values (`group_size`). Null values are excluded; keys must not be null.
    """
    band = floor(
        signum(column) * log1p(F.abs(col(column).cast("double"))) * _BANDS_PER_FACTOR_E
    )
    counts = (
        rows.filter(col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("ties"))
        .withColumn("_band", band)
    )
    group_window = Window.partitionBy(*keys)
    band_sizes = counts.groupBy(*keys, "_band").agg(F.sum("ties").alias("size"))
    offsets = band_sizes.select(
        *keys,
        "_band",
        _sum_before("size", group_window.orderBy("_band")).alias("_offset"),
        F.sum("size").over(group_window).alias("group_size"),
    )
    num_below = col("_offset") + _sum_before(
        "ties", Window.partitionBy(*keys, "_band").orderBy(column)
    )
    return counts.join(offsets, [*keys, "_band"]).select(
        *keys, column, "ties", num_below.alias("below"), "group_size"
    )


def exact_medians(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact `median` of each group with a non-null value, averaging the middle two for an even count."""

    def value_at(index: Column) -> Column:
        return F.max(when(col("below") <= index, col(column))).cast("double")

    size = col("group_size")
    median = (value_at(floor((size - 1) / 2)) + value_at(floor(size / 2))) / 2
    return value_ranks(rows, keys, column).groupBy(*keys).agg(median.alias("median"))


def with_range_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows by `keys` and `order` into slices of similar size, adding the partition ID as `slice`.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent for all downstream readers.
    """
    return checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn("slice", spark_partition_id())
    )


def with_running_total(rows: DataFrame, order: Sequence[str], column: str) -> DataFrame:
    """Add `total`, the cumulative sum of `column` up to and including each row. `order` must be unique per row.

    The unpartitioned window and the broadcast handle only one row per shuffle partition.
    """
    sliced = with_range_slices(rows, [], order)
    sums = sliced.groupBy("slice").agg(F.sum(column).alias("_sum"))
    offsets = broadcast(
        sums.select(
            "slice", _sum_before("_sum", Window.orderBy("slice")).alias("_offset")
        )
    )
    total = col("_offset") + coalesce(
        F.sum(column).over(Window.partitionBy("slice").orderBy(*order)), lit(0)
    )
    return sliced.join(offsets, "slice").select(*rows.columns, total.alias("total"))


def with_lag_and_lead(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add each row's 1-based `position` in its group, the `group_size`, and the `previous` and `next` row's `value`
    (null at group boundaries). `rows` must come from `with_range_slices`, and `order` must be unique within a group.
    """
    slice_keys = [*keys, "slice"]
    across_slices = Window.partitionBy(*keys).orderBy("slice")
    summaries = rows.groupBy(*slice_keys).agg(
        count("*").alias("size"),
        min_by(value, struct(*order)).alias("first"),
        max_by(value, struct(*order)).alias("last"),
    )
    context = struct(
        _sum_before("size", across_slices).alias("offset"),
        F.sum("size").over(Window.partitionBy(*keys)).alias("size"),
        lag("last").over(across_slices).alias("before"),
        lead("first").over(across_slices).alias("after"),
        col("size").alias("slice_size"),
    )
    within_slice = Window.partitionBy(*slice_keys).orderBy(*order)
    row_number = F.row_number().over(within_slice)
    is_last = row_number == col("_around.slice_size")
    new_cols = {
        "position": col("_around.offset") + row_number,
        "group_size": col("_around.size"),
        "previous": when(row_number == 1, col("_around.before")).otherwise(
            lag(value).over(within_slice)
        ),
        "next": when(is_last, col("_around.after")).otherwise(
            lead(value).over(within_slice)
        ),
    }
    return (
        rows.join(summaries.select(*slice_keys, context.alias("_around")), slice_keys)
        .withColumns(new_cols)
        .drop("_around")
    )
