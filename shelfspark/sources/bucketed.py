"""Versioned tables in Spark's native bucketed layout, so lookup cost scales with key count rather than table size.

Every write stores a key's rows in files named with its bucket ID. A lookup hashes the requested keys the same way and
reads only the matching bucket files. Spark knows their partitioning, so joins and aggregations on the key do not
shuffle the bucketed side.
"""

from collections.abc import Collection, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from shelfspark.operators.merge import last_per_key
from shelfspark.operators.sizing import estimate_size_bytes
from shelfspark.scratch import catalog_name
from shelfspark.sources import files
from shelfspark.sources.versioned import SNAPSHOT, Version, VersionedTable

# Target bucket size: roughly how much a lookup reads per key, subject to the bucket count limits.
BUCKET_BYTES = 16 << 20
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16

MERGE_FAN_IN = 8


def write_buckets(
    rows: DataFrame, folder: str, columns: Sequence[str], buckets: int
) -> None:
    """Write like `files.write_folder`, but bucketed. Large buckets are split across tasks and small ones coalesced."""
    writer = (
        rows.hint("rebalance", buckets, *columns)
        .write.bucketBy(buckets, *columns)
        .sortBy(*columns)
    )
    with catalog_name(rows.sparkSession) as name:
        writer.saveAsTable(
            name,
            "parquet",
            path=files.qualify_path(rows.sparkSession, folder),
            **files.SUCCESS_MARKER_OPTIONS,
        )


def _build_bucket_glob(buckets: Collection[int]) -> str:
    """Build a glob for the given buckets' files. Grouping IDs by prefix keeps matching fast for long lists."""
    prefix_groups = groupby(
        sorted(f"{bucket:05d}" for bucket in buckets), lambda number: number[:3]
    )
    patterns = [
        prefix + "{" + ",".join(number[3:] for number in numbers) + "}"
        for prefix, numbers in prefix_groups
    ]
    return "*_{" + ",".join(patterns) + "}.*"


class BucketedTable(VersionedTable):
    """A `VersionedTable` bucketed by the `bucket_by` columns, which must be a subset of its `key` if it has one.

    The bucket count is chosen at each snapshot, based on the table's previous size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_by: Sequence[str],
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, key)
        self.bucket_by = list(bucket_by)

    def buckets(self) -> int:
        """Return the current bucket count. The table must exist."""
        snapshot, deltas = self._current()
        marker_prefix = self._note((deltas + snapshot)[-1].first_number)
        return next(
            int(name[len(marker_prefix) :])
            for name in files.list_names(self.spark, self.path)
            if name.startswith(marker_prefix)
        )

    def covering(self, wanted: DataFrame) -> DataFrame:
        """Return a superset of the rows matching `wanted` on `bucket_by`, reading only the relevant buckets."""
        fields = StructType.fromDDL(self.schema)
        keys = wanted.select(
            *[col(name).cast(fields[name].dataType) for name in self.bucket_by]
        )
        rows = self._buckets_of(keys)
        if self.key and len(self.key) < len(fields):
            rows = last_per_key(
                rows.join(keys, self.bucket_by, "left_semi"), self.key, ["_version"]
            )
        return rows.select(*fields.names)

    def tidy(self) -> None:
        """Compact small deltas, and rebucket the table once it needs more than twice its current bucket count.

        The table at least doubles between rebucketings, so the total data rewritten is about twice its size.
        """
        self.merge_additions(MERGE_FAN_IN)
        if self.exists() and self._fitting_buckets() > 2 * self.buckets():
            self.replace(self.read())

    @staticmethod
    def _note(number: str) -> str:
        return f"_BUCKETS-{number}-"

    def _fitting_buckets(self) -> int:
        snapshot, deltas = self._current()
        size_bytes = estimate_size_bytes(self._scan(snapshot + deltas))
        return min(
            max(1 << (size_bytes // BUCKET_BYTES).bit_length(), MIN_BUCKETS),
            MAX_BUCKETS,
        )

    def _touched(self, keys: DataFrame, buckets: int) -> Collection[int]:
        return keys.agg(
            collect_set(pmod(F.hash(*self.bucket_by), lit(buckets)))
        ).first()[0]

    def _buckets_of(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets for `keys` from the latest snapshot onwards, including their `_version`."""
        (snapshot, deltas), schema = self._current(), f"{self.schema}, _version string"
        buckets = self.buckets() if snapshot or deltas else 0
        bucket_ids = buckets and self._touched(keys, buckets)
        if not bucket_ids:
            return files.read_folders(self.spark, [], schema)
        folders = ",".join("-".join(version) for version in snapshot + deltas)
        location = f"{files.qualify_path(self.spark, self.path)}/{{{folders}}}".replace(
            "'", r"\'"
        )
        with catalog_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS (pathGlobFilter '{_build_bucket_glob(bucket_ids)}') "
                f"CLUSTERED BY ({', '.join(self.bucket_by)}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _store(self, rows: DataFrame, version: Version) -> None:
        if version.kind == SNAPSHOT or not self.exists():
            buckets = self._fitting_buckets()
            files.touch(
                self.spark, f"{self.path}/{self._note(version.number)}{buckets}"
            )
        else:
            buckets = self.buckets()
        versioned_rows = rows.withColumn("_version", lit(version.number))
        write_buckets(versioned_rows, self._folder(version), self.bucket_by, buckets)


class BucketedTableSubset(BucketedTable):
    """The subset of a `BucketedTable` that a small group of batches can look up.

    Each batch covers a large share of the keys, so bucket pruning is skipped to avoid evaluating the batch again.
    """

    def _touched(self, keys: DataFrame, buckets: int) -> Collection[int]:
        return range(buckets)
