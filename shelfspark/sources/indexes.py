"""Narrow, bucketed projections of a table's keys that act as database indexes during loads.

Indexes are optional. Once one is built, every lookup first applies the table's newer writes from any job, then reads
only the buckets it needs. Without an index, the lookup falls back to a full table scan. Lookups therefore never return
stale data, and a failure between a table write and its index update loses nothing.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfspark.operators.merge import filter_new_rows
from shelfspark.scratch import temporary_folder
from shelfspark.sources.bucketed import BucketedTable, BucketedTableSubset
from shelfspark.sources.versioned import VersionedTable

# Load steps run concurrently and may build the same index.
_build_locks: defaultdict[str, Lock] = defaultdict(Lock)

_subset_cache: ContextVar[dict[str, BucketedTableSubset]] = ContextVar("excerpts")


@contextmanager
def using_excerpts() -> Iterator[None]:
    """Open a scope in which `Index.limit_to` can cache index subsets. The stored indexes remain intact."""
    token = _subset_cache.set({})
    try:
        yield
    finally:
        _subset_cache.reset(token)


class Index:
    """An index built by applying `derive` to the rows of `table`, stored next to it in the bucketed table `entries`."""

    def __init__(
        self,
        table: VersionedTable,
        schema: str,
        bucket_by: Sequence[str],
        derive: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = (),
    ):
        self.table, self.derive = table, derive
        path = f"{table.path}.by-{'-'.join(bucket_by)}"
        self.entries = _subset_cache.get({}).get(path) or BucketedTable(
            table.spark, path, schema, bucket_by, key
        )

    def build(self) -> Self:
        """Create the index, or refresh it incrementally from the table's newer writes."""
        with _build_locks[self.entries.path]:
            if self.entries.last_label() != self.table.last_write():
                self.entries.follow(self.table, self.derive)
                self.entries.tidy()
        return self

    def covering(self, lookup_keys: DataFrame) -> DataFrame:
        """Return a superset of the index entries matching `lookup_keys`."""
        return (
            self.build().entries.covering(lookup_keys)
            if self.entries.exists()
            else self.derive(self.table.read())
        )

    def in_place(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the `covering` entries, hinted for a sort-merge join that reuses the index's bucketing.

        Spark would otherwise broadcast a small index, sending all its keys through the driver for every batch.
        """
        entries = self.covering(lookup_keys)
        return entries.hint("merge") if self.entries.exists() else entries

    def narrowed(self, lookup_keys: DataFrame) -> DataFrame:
        """Return `covering` without other keys from the same buckets, so a broadcast holds only the batch's keys."""
        entries = self.covering(lookup_keys)
        key_columns = self.entries.bucket_by
        if not self.entries.exists():
            return entries
        return entries.join(
            lookup_keys.select(*key_columns).distinct().hint("merge"),
            key_columns,
            "left_semi",
        )

    def limit_to(self, lookup_keys: DataFrame) -> None:
        """Restrict the index to the materialized `lookup_keys` plus later table writes, within `using_excerpts`.

        Multiple batches then share one read of the stored index. They must not look up any other existing key.
        """
        matched_entries = self.build().narrowed(lookup_keys)
        full_index = self.entries
        folder = temporary_folder(full_index.spark, "excerpt")
        subset = BucketedTableSubset(
            full_index.spark,
            folder,
            full_index.schema,
            full_index.bucket_by,
            full_index.key,
        )
        subset.replace(matched_entries, full_index.last_label())
        subset.tidy()
        self.entries = _subset_cache.get()[full_index.path] = subset


class KeyIndex(Index):
    """An index of the distinct `key` values in an append-only table."""

    def __init__(self, table: VersionedTable, key: Sequence[str]):
        fields = StructType.fromDDL(table.schema)
        schema = ", ".join(
            f"{name} {fields[name].dataType.simpleString()}" for name in key
        )
        super().__init__(table, schema, key, lambda rows: rows.select(*key).distinct())

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        return (
            filter_new_rows(rows, self.in_place(rows), self.entries.bucket_by)
            if self.table.exists()
            else rows
        )

    def insert_ignore(self, rows: DataFrame, label: str) -> None:
        """Append the rows with new keys, unless a write with `label` already exists. Keys in `rows` must be unique."""
        if not self.table.has(label):
            self.table.append(self.absent(rows), label)
