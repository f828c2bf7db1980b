"""Parquet file streaming sources and a runner that calls a handler for each micro-batch.

Crawl data can arrive months late and must still be processed exactly once, so these jobs use neither event-time
watermarks nor unbounded executor state. Long-lived state is stored in versioned tables and written under the
micro-batch's label, which makes replaying a batch after a failure idempotent.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfspark.functions.json_values import allow_duplicate_json_keys
from shelfspark.operators.sizing import estimate_scan_tasks
from shelfspark.scratch import temporary_checkpoints
from shelfspark.sources import files
from shelfspark.sources.inputs import read_table, table_path
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.sources.versioned import listing_versions_once
from shelfspark.sources.warehouse import IMPORT_LABEL, Warehouse

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from `path` using the schema declared for the table `name`."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    data_dir: str, name: str, warehouse: Warehouse, min_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of at least `min_batches` micro-batches, in no particular order.

    A directory with enough files is streamed in place. Any other table is repartitioned once into a staging copy in
    the warehouse, so that an interrupted replay can resume from the same files.
    """
    spark = warehouse.spark
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    if len(df.inputFiles()) < min_batches or not files.exists(spark, path):
        staging_table = warehouse.side_table(f"replays/{name}", SCHEMAS[name])
        staging_table.replace(
            df.repartition(min_batches * estimate_scan_tasks(df)), IMPORT_LABEL
        )
        df = staging_table.read()
        path = staging_table.folder_of(IMPORT_LABEL)
    return read_stream(
        spark,
        path,
        name,
        min(max(len(df.inputFiles()) // min_batches, 1), FILES_PER_BATCH),
    )


class StreamJob(NamedTuple):
    """A job that calls `handle(batch_df, warehouse, label)` for each micro-batch of its `streamed` tables.

    Multiple streams are unioned by name, with missing columns set to null, so that one label covers them all.
    The `stored` tables must already exist in the warehouse. `prepare` is applied to the stream before
    `foreachBatch`, so it can use stateful operators.
    """

    name: str
    handle: Callable[[DataFrame, Warehouse, str], None]
    streamed: Sequence[str]
    stored: Sequence[str] = ()
    prepare: Callable[[DataFrame], DataFrame] = lambda stream: stream

    def start(
        self,
        streams: Sequence[DataFrame],
        warehouse: Warehouse,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint in the warehouse.

        With a trigger `interval`, such as '5 minutes', it runs until stopped. Otherwise it stops once caught up.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is persisted in the checkpoint, so labels cannot collide with those of another stream.
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with temporary_checkpoints(warehouse.spark), listing_versions_once():
                self.handle(batch_df, warehouse, f"{query_id}-{batch_id}")

        # Set this first, because a streaming query copies the session configuration when it starts.
        allow_duplicate_json_keys(warehouse.spark)
        return (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
            .transform(self.prepare)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{warehouse.root}/progress/{self.name}")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def follow(
        self, landing_dir: str, warehouse: Warehouse, interval: str | None = None
    ) -> None:
        """Process files as they arrive in `landing_dir`, which has one subdirectory per streamed table."""
        if missing := [
            name for name in self.stored if not warehouse.table(name).exists()
        ]:
            raise ValueError(
                f"{self.name} needs the tables {missing} in {warehouse.root}"
            )
        streams = [
            read_stream(warehouse.spark, f"{landing_dir}/{name}", name)
            for name in self.streamed
        ]
        self.start(streams, warehouse, interval).awaitTermination()

    def replay(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Warehouse:
        """Build the job's output tables by replaying the tables in `data_dir` as streams."""
        warehouse = Warehouse.imported(spark, data_dir, *self.stored, root=output_dir)
        self.start(
            [replay_table(data_dir, name, warehouse) for name in self.streamed],
            warehouse,
        ).awaitTermination()
        return warehouse
