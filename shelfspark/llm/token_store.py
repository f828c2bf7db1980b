"""Store a tokenised corpus as ORC files sorted by ascending document id.

ORC stores token ids and document lengths as run-length encoded integers, in stripes that tasks read independently.
Each row group in a stripe has an index entry with min/max statistics and a Bloom filter on the document id, so readers
can skip row groups that cannot match a predicate. A manifest, written last, records the document id range and token
range of each file, so most files are pruned without being opened.
"""

import os
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from shelfspark.llm.documents import (
    read_corpus_table,
    sanitize_utf8,
    configure_small_arrow_batches,
)
from shelfspark.llm.tokens import load_vocabulary
from shelfspark.llm.word_tokens import WordEncoder
from shelfspark.scratch import scratch_folder
from shelfspark.session import register_pickle_by_value
from shelfspark.sources import files

register_pickle_by_value(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# `part` is the id of the partition that wrote the row, and `offset` is the row's token offset within that partition.
_ROW_SCHEMA = "part int, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class StripeLayout:
    """ORC stripe and index settings. Smaller stripes and row groups make lookups cheaper but files larger."""

    stripe_bytes: int = 32 << 20
    rows_per_group: int = 1000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the ORC writer options. Format 0.12 uses version 2 of the integer run-length encoding (RLEv2)."""
        return {
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": 1,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.false_positive_rate,
            "compression": self.compression,
        }


DEFAULT_LAYOUT = StripeLayout()


class _PickledByValue(NamedTuple):
    """Wrapper that unpickles to `value`. A plain broadcast pickles its class by reference, and executors may lack it."""

    value: object

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def _build_record_batch(
    keys: pa.RecordBatch, id_lists: pa.Array, end_id: int, base_offset: int
) -> pa.RecordBatch:
    counts = id_lists.value_lengths().to_numpy()
    ids = np.insert(id_lists.flatten().to_numpy(), np.cumsum(counts), end_id).view(
        np.int32
    )
    offsets = np.concatenate([[0], np.cumsum(counts + 1)])
    columns = {
        "offset": base_offset + offsets[:-1],
        "n_tokens": counts + 1,
        "ids": pa.ListArray.from_arrays(offsets, ids),
    }
    return pa.record_batch({"part": keys["part"], "doc_id": keys["doc_id"], **columns})


def _range_partition_by_id(documents: DataFrame, parts: int | None) -> DataFrame:
    """Range-partition documents by id and add `part`. The source partition id salts duplicate rows to limit skew."""
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    salted = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    partitioned = (
        salted.repartitionByRange(parts, *sort_keys)
        if parts
        else salted.repartitionByRange(*sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys).select(
        spark_partition_id().alias("part"), "doc_id", "text"
    )


def _with_global_offsets(manifest: DataFrame, df: DataFrame) -> DataFrame:
    """Add each row's global token offset as `start`. The broadcast is only 12 bytes per written partition."""
    part_offsets = broadcast(manifest.select("part", "start"))
    start = (col("start") + col("offset")).alias("start")
    return df.join(part_offsets, "part").select("doc_id", start, "n_tokens", "ids")


class TokenStore:
    """An ORC token store in the directory `path`.

    Read methods return `doc_id`, `start` (the total token count of all preceding documents), `n_tokens` and `ids`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tokens_path = f"{path}/tokens"
        self.manifest_path = f"{path}/manifest"

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str | None = None,
        end_id: int = END_ID,
        layout: StripeLayout = DEFAULT_LAYOUT,
        parts: int | None = None,
    ) -> None:
        """Tokenise each text, append the EOS token `end_id` and write the ids. The store must not already exist.

        `tokenizer_path` is a `tokenizers` file and defaults to `TOKENIZER_FILE` in `TOKENIZER_DIR`. Special token
        strings are encoded as plain text. Texts are shuffled once, into `parts` files or as many as Spark chooses.

        A null or empty text produces only `end_id`, and each text is one row regardless of length. Rows are not
        deduplicated. Rows with the same id are ordered by text hash, and null ids sort last. Other columns are
        ignored, and an empty input produces an empty store.
        """
        vocabulary = load_vocabulary(
            tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
        )
        encoder = self.spark.sparkContext.broadcast(
            _PickledByValue(WordEncoder(vocabulary))
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for batch in batches:
                for id_lists in encoder.value.encode(batch["text"]):
                    output_batch = _build_record_batch(
                        batch[: len(id_lists)], id_lists, end_id, token_offset
                    )
                    batch = batch[len(id_lists) :]
                    token_offset = token_offset + len(output_batch["ids"].values)
                    yield output_batch
            pa.default_memory_pool().release_unused()

        configure_small_arrow_batches(self.spark)
        encoded = _range_partition_by_id(documents, parts).mapInArrow(
            encode_partition, _ROW_SCHEMA
        )
        encoded.write.options(**layout.options()).orc(self.tokens_path)
        encoder.unpersist()
        files.write_folder(self._summarised_parts(), self.manifest_path)

    def manifest(self) -> DataFrame:
        """Return each `part` with its `files`, `first_doc_id`, `last_doc_id`, `documents`, `tokens` and `start`."""
        if not files.is_complete(self.spark, self.manifest_path):
            raise FileNotFoundError(
                f"{self.manifest_path} is missing: the store was not written to its end"
            )
        return self.spark.read.parquet(self.manifest_path)

    def read(self) -> DataFrame:
        """Read all documents without a shuffle. Files are split across tasks by stripe."""
        return _with_global_offsets(self.manifest(), self._scan(self.tokens_path))

    def documents(self, doc_ids: Collection[int]) -> DataFrame:
        """Look up documents by id, pruning files and row groups that cannot contain a match."""
        ids, manifest = sorted(doc_ids), self.manifest()
        parts = manifest.filter(col("first_doc_id").isNotNull()).collect()
        candidates = [
            row
            for row in parts
            if bisect_left(ids, row.first_doc_id) < bisect_right(ids, row.last_doc_id)
        ]
        return _with_global_offsets(
            manifest, self._scan_parts(candidates).filter(col("doc_id").isin(ids))
        )

    def stretch(self, start: int, end: int) -> DataFrame:
        """Read the documents that overlap the token range [`start`, `end`), trimming their ids to that range."""
        row_start = col("start")
        n_tokens = col("n_tokens")
        manifest = self.manifest()
        parts = manifest.filter(
            (row_start < end) & (row_start + col("tokens") > start)
        ).collect()
        df = self._scan_parts(parts)
        if parts:
            # Filter on a stored column so that predicate pushdown can skip row groups outside the range.
            min_offset = min(start - row.start - row.longest for row in parts)
            df = df.filter(
                col("offset").between(min_offset, max(end - row.start for row in parts))
            )
        slice_start = greatest(row_start, lit(start))
        slice_end = least(row_start + n_tokens, lit(end))
        ids = F.slice(
            "ids",
            (slice_start - row_start + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        overlapping = _with_global_offsets(manifest, df).filter(slice_start < slice_end)
        return overlapping.withColumns(
            {"start": slice_start, "n_tokens": slice_end - slice_start, "ids": ids}
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(_ROW_SCHEMA).orc(list(paths))

    def _scan_parts(self, parts: list[Row]) -> DataFrame:
        return self._scan(
            *[f"{self.tokens_path}/{name}" for row in parts for name in row.files]
        )

    def _summarised_parts(self) -> DataFrame:
        """Build the manifest without reading `ids`. With one row per partition, the unpartitioned window is safe."""
        parts = (
            self._scan(self.tokens_path)
            .groupBy("part")
            .agg(
                collect_set("_metadata.file_name").alias("files"),
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                count("*").alias("documents"),
                F.sum("n_tokens").alias("tokens"),
                F.max("n_tokens").alias("longest"),
            )
        )
        return parts.withColumn(
            "start", F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
        )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of token ids, serialised as little-endian uint32 values."""

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.int64(),
        )

    return checksum(ids)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to ORC, then read back each document's offset, token count and checksum."""
    store = TokenStore(spark, output_dir or scratch_folder(spark, "token_store"))
    store.write(read_corpus_table(spark, data_dir, "documents"), tokenizer_path)
    return store.read().select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )
