"""A Parquet table stored as a sequence of immutable versions.

Plain Parquet has no transactions, so a job that fails during an overwrite loses the table. Instead, every write
goes to a new numbered directory and is committed only once Spark creates its `_SUCCESS` file. A write can have
a label, such as a run ID. Reusing a committed label is a no-op, which makes restarts and replayed micro-batches
idempotent. Each table supports one writer at a time, and obsolete directories are left to the storage retention policy.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from shelfspark.operators.merge import last_per_key, filter_new_rows, upsert
from shelfspark.sources import files

# A write labelled 'run--7' is one part of the multipart write 'run'.
PART_SEPARATOR = "--"

# A merge compacts consecutive appends. Its label holds the first append's version number and the compaction tier.
SNAPSHOT = "snapshot"
_ADDITION = "addition"
_MERGE = "merge"
_LABEL = r"[\w.-]*"
_FOLDER_NAME = re.compile(rf"(\d{{8}})-({SNAPSHOT}|{_ADDITION}|{_MERGE})-({_LABEL})")
_PERIOD = "period"


class Version(NamedTuple):
    """Metadata for a single write, parsed from its directory name."""

    number: str
    kind: str
    label: str

    @property
    def first_number(self) -> str:
        return self.label.partition(".")[0] if self.kind == _MERGE else self.number

    @property
    def tier(self) -> int:
        return int(self.label.partition(".")[2]) if self.kind == _MERGE else 0


_version_cache: ContextVar[dict[str, list[Version]]] = ContextVar("listings")


@contextmanager
def listing_versions_once() -> Iterator[None]:
    """Cache each table's version listing within the block. Once cached, only the block's own writes update it."""
    token = _version_cache.set({})
    try:
        yield
    finally:
        _version_cache.reset(token)


class VersionedTable:
    """A table at `path`, made up of its latest snapshot and all subsequent appends.

    If `key` is set, appends are upserts, and the key must be unique within each write. If `period` is set to an
    integer-valued SQL expression, each write is partitioned by that expression, which lets readers prune
    partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        period: str = "",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.period = period

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return bool(self.last_write())

    def last_write(self) -> str:
        """Return the version number of the latest committed write as a sortable string, or '' if there is none."""
        return next(
            (version.number for version in self._complete(self._own_writes())), ""
        )

    def last_label(self, prefix: str = "") -> str:
        """Return the most recently committed label that starts with `prefix`, or '' if there is none."""
        labelled = (
            version
            for version in self._own_writes()
            if version.label and version.label.startswith(prefix)
        )
        return next((version.label for version in self._complete(labelled)), "")

    def has(self, label: str) -> bool:
        """Return whether a write with this exact label has been committed."""
        return any(
            self._complete(
                version for version in self._own_writes() if version.label == label
            )
        )

    def read(
        self, before: str | None = None, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current table, or its state before the write labelled `before`, optionally pruned to `periods`.

        Returns an empty DataFrame if the table has never been written.
        """
        snapshot, appends = self._current(before)
        if not (self.key and appends):
            return self._scan(snapshot + appends, periods)
        latest_df = self._latest_rows(appends, periods)
        return (
            upsert(self._scan(snapshot, periods), latest_df, self.key)
            if snapshot
            else latest_df
        )

    def written(self, label: str) -> DataFrame:
        """Return the rows written under `label`."""
        return self._scan(self._labelled(label))

    def grew_only_by(self, label: str) -> bool:
        """Return whether the table holds exactly its rows from before the write `label`, plus that write's rows."""
        snapshot, appends = self._current(before=label)
        return not self.key and self._current() == (
            snapshot,
            self._labelled(label) + appends,
        )

    def folder_of(self, label: str) -> str:
        """Return the output directory of the write with this label."""
        return self._folder(self._labelled(label)[0])

    def highest(self, column: str) -> int:
        """Return the high-water mark of an integer column across all versions, or 0.

        The result is cached in a marker file in the latest write's directory, so the next call scans only newer writes.
        """
        prefix = f"_HIGHEST-{column}-"
        max_value = 0
        unscanned = []
        for version in self._complete(self._own_writes()):
            if markers := [
                f
                for f in files.list_names(self.spark, self._folder(version))
                if f.startswith(prefix)
            ]:
                max_value = int(markers[0].removeprefix(prefix))
                break
            unscanned.append(version)
        if unscanned:
            max_value = max(
                max_value, self._scan(unscanned).agg(F.max(column)).first()[0] or 0
            )
            files.touch(self.spark, f"{self._folder(unscanned[0])}/{prefix}{max_value}")
        return max_value

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents by writing `df` as a new snapshot."""
        self._write(df, SNAPSHOT, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` without rewriting existing data."""
        self._write(df, _ADDITION, label)

    def append_new(self, df: DataFrame, keys: Sequence[str], label: str = "") -> None:
        """Append the rows of `df` whose `keys` are not already in the table."""
        self.append(
            filter_new_rows(df, self.read(), keys) if self.exists() else df, label
        )

    def added_since(self, version_number: str) -> DataFrame | None:
        """Return the rows appended after `version_number`, or None if a newer snapshot exists."""
        newer = list(
            self._complete(
                takewhile(
                    lambda version: version.number > version_number, self._own_writes()
                )
            )
        )
        if any(version.kind == SNAPSHOT for version in newer):
            return None
        return self._latest_rows(newer) if self.key and newer else self._scan(newer)

    def follow(self, source: Self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Incrementally sync this table from `source`, applying `transform` to new writes only."""
        synced_version = self.last_label()
        source_version = source.last_write()
        if source_version > synced_version:
            if (appended_df := source.added_since(synced_version)) is None:
                self.replace(transform(source.read()), source_version)
            else:
                self.append(transform(appended_df), source_version)

    def merge_additions(self, fan_in: int) -> None:
        """Run tiered compaction, merging the latest `fan_in` appends whenever they are in the same tier.

        Over n appends, this rewrites each row about log(n) times and leaves about log(n) directories to read.
        """
        while True:
            candidates = self._current()[1][:fan_in]
            if (
                len(candidates) < fan_in
                or len({version.tier for version in candidates}) > 1
            ):
                return
            merged_df = (
                self._latest_rows(candidates) if self.key else self._scan(candidates)
            )
            label = f"{candidates[-1].first_number}.{candidates[0].tier + 1}"
            self._write(
                merged_df if self.period else merged_df.hint("rebalance"), _MERGE, label
            )

    def compact(self, max_appends: int = 0) -> None:
        """Compact the table into a new snapshot if it has more than `max_appends` appends."""
        if len(self._current()[1]) > max_appends:
            self.replace(self.read())

    def _begun(self) -> list[Version]:
        """List all versions, including uncommitted ones, newest first."""
        cache = _version_cache.get({})
        if self.path not in cache:
            matches = map(
                _FOLDER_NAME.fullmatch,
                reversed(files.list_names(self.spark, self.path)),
            )
            cache.setdefault(
                self.path, [Version(*match.groups()) for match in matches if match]
            )
        return cache[self.path]

    def _own_writes(self) -> Iterator[Version]:
        return (version for version in self._begun() if version.kind != _MERGE)

    def _complete(self, versions: Iterable[Version]) -> Iterator[Version]:
        return (
            version
            for version in versions
            if files.is_complete(self.spark, self._folder(version))
        )

    def _labelled(self, label: str) -> list[Version]:
        prefix = label + PART_SEPARATOR
        writes = (
            version
            for version in self._own_writes()
            if (version.label + PART_SEPARATOR).startswith(prefix)
        )
        return list(self._complete(writes))

    def _current(
        self, before: str | None = None
    ) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot, if any, and later appends, with merges replacing the appends they compacted."""
        cutoff = self._labelled(before)[-1:] if before else []
        appends = []
        for version in self._begun():
            is_excluded = cutoff and version.number >= cutoff[0].first_number
            if is_excluded or not any(self._complete([version])):
                continue
            if version.kind == SNAPSHOT:
                return [version], appends
            appends.append(version)
            cutoff = [version]
        return [], appends

    def _folder(self, version: Version) -> str:
        return f"{self.path}/{'-'.join(version)}"

    def _scan(
        self, versions: list[Version], periods: Collection[int] | None = None
    ) -> DataFrame:
        paths = [self._folder(version) for version in versions]
        if self.period:
            paths = [
                f"{version_dir}/{name}"
                for version_dir in paths
                for name in files.list_names(self.spark, version_dir)
                if name.startswith(_PERIOD)
                and (periods is None or int(name.partition("=")[2]) in periods)
            ]
        return files.read_folders(self.spark, paths, self.schema)

    def _latest_rows(
        self, appends: list[Version], periods: Collection[int] | None = None
    ) -> DataFrame:
        dfs_by_version = {
            version.number: self._scan([version], periods) for version in appends
        }
        if len(appends) == 1:
            return dfs_by_version[appends[0].number]
        versioned_dfs = [
            df.withColumn("_version", lit(number))
            for number, df in dfs_by_version.items()
        ]
        return last_per_key(
            reduce(DataFrame.union, versioned_dfs), self.key, ["_version"]
        ).drop("_version")

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"a label may hold only letters, digits, '-', '_' and '.': {label!r}"
            )
        if label and self.has(label):
            return
        if self.schema:
            df = df.select(
                *[
                    col(field.name).cast(field.dataType)
                    for field in StructType.fromDDL(self.schema)
                ]
            )
        versions = self._begun()
        version = Version(
            f"{int(versions[0].number) + 1 if versions else 1:08d}", kind, label
        )
        _version_cache.get({})[self.path] = [version, *versions]
        self._store(df, version)

    def _store(self, df: DataFrame, version: Version) -> None:
        if self.period:
            df = df.withColumn(_PERIOD, expr(self.period)).hint("rebalance", _PERIOD)
        files.write_folder(df, self._folder(version), _PERIOD if self.period else None)
