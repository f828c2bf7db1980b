"""The directory of versioned tables written by the batch and streaming jobs."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfspark.concurrency import run_concurrently
from shelfspark.scratch import scratch_folder
from shelfspark.sources.indexes import KeyIndex
from shelfspark.sources.inputs import read_table
from shelfspark.sources.schemas import SCHEMAS, TABLE_KEYS
from shelfspark.sources.versioned import VersionedTable

IMPORT_LABEL = "import"

# A rejected record: the page ID, the rejected part ('page', 'option 3', ...), the reason and the raw text.
REJECT_SCHEMA = "page_id bigint, part string, reason string, found string"


def new_run_id() -> str:
    """Generate a unique ID for a new run. A restarted run should reuse its original ID."""
    return uuid.uuid4().hex


class Warehouse:
    """Named tables and their rejected records, stored under `root` (default: a new scratch directory)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_folder(spark, "warehouse")

    @classmethod
    def imported(
        cls, spark: SparkSession, data_dir: str, *names: str, root: str | None = None
    ) -> "Warehouse":
        """Return a warehouse at `root`, seeded with the named tables from `data_dir`."""
        warehouse = cls(spark, root)
        warehouse.import_tables(data_dir, *names)
        return warehouse

    def import_tables(self, data_dir: str, *names: str) -> None:
        """Import the named tables from `data_dir`, skipping any that already exist in the warehouse."""

        def import_if_missing(name: str) -> None:
            if not self.table(name).exists():
                self.table(name).replace(
                    read_table(self.spark, data_dir, name), IMPORT_LABEL
                )

        run_concurrently(
            self.spark, *[partial(import_if_missing, name) for name in names]
        )

    def table(self, name: str) -> VersionedTable:
        """Return the table `name` with its declared schema."""
        return self.side_table(name, SCHEMAS[name], TABLE_KEYS.get(name, ()))

    def side_table(
        self, name: str, schema: str, key: Sequence[str] = (), period: str = ""
    ) -> VersionedTable:
        """Return an auxiliary table that holds a single job's output or processing state."""
        return VersionedTable(self.spark, f"{self.root}/{name}", schema, key, period)

    def after_run(self, name: str, run_id: str) -> DataFrame:
        """Read the table `name` as of the append by `run_id`, flagging that run's rows with `is_new`."""
        table = self.table(name)
        existing_df = table.read(before=run_id)
        new_df = table.written(run_id)
        return existing_df.withColumn("is_new", lit(False)).union(
            new_df.withColumn("is_new", lit(True))
        )

    def rejects(self, name: str) -> VersionedTable:
        """Return the quarantine table for records rejected while loading the table `name`."""
        return self.side_table(f"rejects/{name}", REJECT_SCHEMA)

    def reject_index(self, name: str) -> KeyIndex:
        """Return the index of (`page_id`, `part`) keys in the `rejects` table."""
        return KeyIndex(self.rejects(name), ["page_id", "part"])

    def set_aside(self, name: str, rejects: DataFrame, label: str) -> None:
        """Quarantine page parts that failed to load into the table `name`, ignoring duplicates."""
        self.reject_index(name).insert_ignore(rejects, label)
