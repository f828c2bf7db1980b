"""Join results back to checkpointed wide rows, shuffling only the results.

Each task writes its rows to shared storage and assigns each a unique `address`. Consecutive addresses form a `part`,
and the table is bucketed by part, so a task writes only one or a few files. Results are aggregated into one row per
part and shuffled to that part's bucket. Unlike a broadcast or a fixed-size filter, this scales to any result count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from shelfspark.operators.sizing import (
    get_shuffle_partitions,
    estimate_source_splits,
    with_costly_column,
)
from shelfspark.scratch import checkpoint_bucketed

# A part has at most 2 ** PART_BITS rows, which bounds the number of results collected into one row.
PART_BITS = 16

# Parts are hashed into buckets. Extra buckets reduce collisions, so most parts get their own task.
_BUCKETS_PER_SPLIT = 2


def _group_results_by_part(
    results: DataFrame, part_bits: int, num_buckets: int
) -> DataFrame:
    """Collect each `part`'s sorted `results`, with `slots` mapping a row offset to the first result at or after it."""
    entries = results.select(
        shiftright("address", part_bits).alias("part"),
        struct(
            "address", struct(*results.drop("address").columns).alias("values")
        ).alias("entry"),
    )
    grouped = (
        entries.repartition(num_buckets, "part")
        .groupBy("part")
        .agg(sort_array(collect_list("entry")))
    )
    previous_part_end = shiftleft("part", part_bits) - 1

    def build_slots(entry, index):
        previous_address = coalesce(
            get("results", index - 1)["address"], previous_part_end
        )
        return array_repeat(index, (entry["address"] - previous_address).cast("int"))

    return grouped.toDF("part", "results").withColumn(
        "slots", flatten(transform("results", build_slots))
    )


class CheckpointedRows:
    """A bucketed checkpoint of `df` that supports adding columns without shuffling or sorting its rows."""

    def __init__(self, df: DataFrame, part_bits: int = PART_BITS):
        target_buckets = max(
            _BUCKETS_PER_SPLIT * estimate_source_splits(df),
            get_shuffle_partitions(df.sparkSession),
        )
        max_buckets = int(
            df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        self._part_bits = part_bits
        self._buckets = min(target_buckets, max_buckets)
        addressed = df.select(
            monotonically_increasing_id().alias("address"), struct("*").alias("row")
        )
        parts = addressed.withColumn("part", shiftright("address", part_bits))
        self._table = checkpoint_bucketed(parts, "part", self._buckets)

    def select(self, *columns: str) -> DataFrame:
        """Read only the given columns, plus an `address` that is unique even across duplicate rows."""
        return self._table.select(
            "address", *[col("row")[name].alias(name) for name in columns]
        )

    def with_results(self, results: DataFrame) -> DataFrame:
        """Left join `results` on `address`, adding its other columns to every row (null if unmatched).

        `results` must have at most one row per address and no map columns, which Spark cannot sort.
        """
        parts = _group_results_by_part(results, self._part_bits, self._buckets).hint(
            "shuffle_hash"
        )
        offset = col("address").bitwiseAND((1 << self._part_bits) - 1).cast("int")
        entry = get("results", get("slots", offset))
        matched = when(entry["address"] == col("address"), entry["values"])
        # with_costly_column pins the lookup next to the join, so later steps don't carry a part's arrays on every row.
        return with_costly_column(
            self._table.join(parts, "part", "left"), "own", matched
        ).select("row.*", "own.*")
