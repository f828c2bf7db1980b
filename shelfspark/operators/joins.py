"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StringType

from shelfspark.operators.pinned import CheckpointedRows
from shelfspark.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)
from shelfspark.scratch import checkpoint

# A salt bucket is a fraction of a task's input, so tasks stay balanced even if several buckets hash to one partition.
_SALT_BUCKETS_PER_TASK = 4

# Maximum number of 64-bit cells in a Bloom filter. With ten million keys, the false positive rate is under 1%.
_FILTER_CELLS = 1 << 22

# Above this rate, reached at about 160 million keys, all rows are checkpointed in place instead of being shuffled.
_MAX_FALSE_POSITIVE_RATE = 0.5


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `dimension`, using a broadcast join if it is small enough and a salted join otherwise.

    `how` is 'inner', 'left', 'left_semi' or 'left_anti'. For `counts`, see `salted_join`.
    """
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(keys), how)
    return salted_join(rows, dimension, keys, how, counts)


class BloomFilter:
    """A Bloom filter on the keys in `wanted` that rejects most non-matching rows without a shuffle.

    It is stored as a table of cells, so its broadcast size is bounded regardless of key count. Null is a valid key.
    """

    def __init__(self, wanted: DataFrame, keys: Sequence[str]):
        key_hash = xxhash64(
            *[col(key).cast(wanted.schema[key].dataType) for key in keys]
        )
        bit_positions = (
            shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
        )
        first_bit, second_bit = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        cell_index = shiftright(key_hash, 12).bitwiseAND(_FILTER_CELLS - 1)
        bit_mask = first_bit.bitwiseOR(second_bit)
        self._cells = checkpoint(
            wanted.groupBy(cell_index.alias("_cell")).agg(
                bit_or(bit_mask).alias("_bits")
            )
        )
        self._passes = (cell_index == self._cells["_cell"]) & (
            bit_mask.bitwiseAND(bitwise_not(self._cells["_bits"])) == 0
        )

    def is_full(self) -> bool:
        """Return whether the false positive rate exceeds the limit. Filters under one byte per cell skip the scan."""
        if estimate_size_bytes(self._cells) < _FILTER_CELLS:
            return False
        (probability_sum,) = self._cells.agg(
            F.sum(F.pow(bit_count("_bits") / 64, 2))
        ).first()
        return (probability_sum or 0) > _MAX_FALSE_POSITIVE_RATE * _FILTER_CELLS

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose keys are in the filter, plus any false positives."""
        return rows.join(broadcast(self._cells), self._passes, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are definitely not in the filter: the complement of `passing`."""
        return rows.join(broadcast(self._cells), self._passes, "left_anti")


def build_key_filter(
    wanted: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a prefilter to shrink a later shuffle. It keeps all rows with keys in `wanted`, and possibly others."""
    wanted = wanted.select(*keys)
    if fits_broadcast(wanted):
        return lambda rows: rows.join(
            broadcast(wanted), list(keys), "left_semi"
        ).select(*rows.columns)
    return BloomFilter(wanted, keys).passing


def join_in_place(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `lookup`, but checkpoint wide rows once and shuffle only their keys, regardless of the match rate."""
    key_aliases = [f"key_{index}" for index in range(len(keys))]
    checkpointed = CheckpointedRows(
        rows.select(*keys, struct("*")).toDF(*key_aliases, "row")
    )
    value_cols = dimension.drop(*keys).columns if how in ("inner", "left") else []
    dimension_values = dimension.select(
        *keys, struct(lit(True).alias("_found"), *value_cols)
    ).toDF(*key_aliases, "match")
    matches = lookup(
        checkpointed.select(*key_aliases),
        dimension_values if value_cols else dimension_values.distinct(),
        key_aliases,
    )
    joined = checkpointed.with_results(matches.select("address", "match"))
    has_match = col("match").isNotNull()
    row_filter = {
        "inner": has_match,
        "left": lit(True),
        "left_semi": has_match,
        "left_anti": ~has_match,
    }[how]
    return joined.filter(row_filter).select(
        "row.*", *[col("match")[name].alias(name) for name in value_cols]
    )


def sparse_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a 'left' or 'left_anti' join on wide rows with a low match rate, shuffling only candidate matches.

    `dimension` should be checkpointed. If it is too large to broadcast, `rows` is scanned twice. If it also saturates
    a Bloom filter, this falls back to `join_in_place`.
    """
    if fits_broadcast(dimension):
        return rows.join(broadcast(dimension), list(keys), how)
    bloom_filter = BloomFilter(dimension, keys)
    if bloom_filter.is_full():
        return join_in_place(rows, dimension, keys, how)
    return bloom_filter.failing(rows).unionByName(
        bloom_filter.passing(rows).join(dimension, list(keys), how),
        allowMissingColumns=True,
    )


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate wide rows, assuming rows with equal `keys` are identical. Only candidate duplicates are shuffled."""
    duplicate_filter = BloomFilter(
        rows.groupBy(*keys).count().filter(col("count") > 1), keys
    )
    if duplicate_filter.is_full():
        checkpointed = CheckpointedRows(
            rows.select(struct(*keys).alias("key"), struct("*").alias("row"))
        )
        first_addresses = (
            checkpointed.select("key")
            .groupBy("key")
            .agg(F.min("address").alias("address"), lit(True).alias("stays"))
        )
        return (
            checkpointed.with_results(first_addresses.drop("key"))
            .filter("stays")
            .select("row.*")
        )
    return duplicate_filter.failing(rows).union(
        duplicate_filter.passing(rows).dropDuplicates(list(keys))
    )


def _salt_hash(rows: DataFrame) -> Column:
    """Hash a row's numeric, date and string values with its partition ID, so even identical rows can be spread out."""
    scalar_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType | DateType | StringType)
    ]
    return F.hash(spark_partition_id(), *scalar_cols)


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys to spread their rows across tasks.

    There are at most a few hot keys per task, which bounds both the broadcast key list and the replicated dimension
    rows. Detecting them takes an extra pass over the key columns, so checkpoint `rows` first if it is expensive to
    compute. To skip that pass, provide `counts`: the key columns followed by each key's row count.
    """
    keys, total_buckets = (
        list(keys),
        get_shuffle_partitions(rows.sparkSession) * _SALT_BUCKETS_PER_TASK,
    )
    counts = (
        rows.groupBy(*keys).agg(count("*").alias("_rows"))
        if counts is None
        else counts.toDF(*keys, "_rows")
    )
    buckets_per_key = ceil(
        col("_rows") / counts.agg(F.sum("_rows")).scalar() * total_buckets
    ).cast("int")
    hot_keys = broadcast(
        counts.select(*keys, buckets_per_key.alias("_pieces")).filter(
            col("_pieces") > 1
        )
    )

    num_buckets = coalesce("_pieces", lit(1))
    # Null join keys never match, so spread those rows across all buckets to avoid skewing one task.
    has_null_key = greatest(lit(False), *[col(key).isNull() for key in keys])
    salt = pmod(
        _salt_hash(rows), when(has_null_key, total_buckets).otherwise(num_buckets)
    )
    salted_rows = rows.join(hot_keys, keys, "left").withColumn("_salt", salt)
    salted_dimension = dimension.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return (
        salted_rows.drop("_pieces")
        .join(salted_dimension.drop("_pieces"), [*keys, "_salt"], how)
        .drop("_salt")
    )
