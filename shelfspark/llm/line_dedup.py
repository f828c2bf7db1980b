"""Deduplicate lines across documents using a sharded minimal perfect hash index over line hashes.

The first pass computes the document frequency of each distinct line hash. Each shard of repeated hashes gets a perfect
hash function that indexes three arrays: a fingerprint to reject unindexed lines, the document count, and the id of the
document that retains the line. The second pass probes those arrays. Line text is never shuffled or joined.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from shelfspark.llm.documents import (
    repartition_for_python,
    read_corpus_table,
    sanitize_utf8,
)
from shelfspark.llm.perfect_hash import PerfectHash
from shelfspark.operators.joins import lookup
from shelfspark.operators.pinned import CheckpointedRows
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

LINES_PER_SHARD = 1 << 16
PROBES_PER_TASK = 1 << 20
MAX_BROADCAST_BYTES = 64 << 20

# About 32 Bloom filter bits per indexed line, enough to reject 97% of unindexed lines.
_INDEX_BYTES_PER_BLOOM_BYTE = 5

# Dtypes of a shard's arrays. Each array is serialised as one binary value.
_ARRAY_TYPES = {
    "level_sizes": "<i8",
    "bits": "<u8",
    "fingerprints": "<u8",
    "counts": "<u4",
    "keepers": "<i8",
}
_SHARD_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in _ARRAY_TYPES)]
)
_CLEANED_TEXT_TYPE = pa.struct(
    [("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]
)
_NULL_ID_SENTINEL = -(2**63)


class LineIndex(NamedTuple):
    """An index of repeated lines, with one row of arrays per shard and the measured total size of those arrays."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    min_length: int


class _LineProbes(NamedTuple):
    """The row index, line number and 128-bit key hash of each line in a batch that meets the minimum length."""

    rows: np.ndarray
    lines: np.ndarray
    hashes: np.ndarray


def _build_probes(texts: pa.Array, min_length: int) -> _LineProbes:
    positions, digests = [], []
    for row, text in enumerate(texts.cast(pa.large_binary())):
        for line_number, key in enumerate(
            map(bytes.strip, text.as_py().lower().split(b"\n"))
        ):
            if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
                positions += row, line_number
                digests.append(xxh3_128_digest(key))
    return _LineProbes(
        *np.array(positions, np.int64).reshape(-1, 2).T,
        np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2),
    )


def _hashes_to_columns(hashes: np.ndarray) -> dict[str, np.ndarray]:
    return dict(zip(("high", "low"), hashes.view(np.int64).T))


def _hashes_from_table(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


def _prepare_documents(documents: DataFrame) -> DataFrame:
    """Sanitise and repartition documents, adding `holder`: the non-null id that decides which one retains a line."""
    holder_id = coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL))
    return repartition_for_python(
        documents.select(
            "doc_id", holder_id.alias("holder"), sanitize_utf8("text").alias("text")
        )
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _hashes_from_table(lines)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    arrays = {
        **perfect_hash._asdict(),
        "fingerprints": hashes[slot_order, 1],
        "counts": np.minimum(lines["documents"].to_numpy()[slot_order], 2**32 - 1),
        "keepers": lines["keeper"].to_numpy()[slot_order],
    }
    serialized = {
        name: [arrays[name].astype(dtype).tobytes()]
        for name, dtype in _ARRAY_TYPES.items()
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})


def build_line_index(
    documents: DataFrame, min_length: int = 20, lines_per_shard: int = LINES_PER_SHARD
) -> LineIndex:
    """Index every line key of at least `min_length` code points that occurs in more than one document.

    A line's key is the line with leading and trailing whitespace stripped and ASCII letters lowercased.
    """

    def extract_distinct_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _, hashes = _build_probes(batch["text"], min_length)
            line_hashes = pa.table(
                {
                    "row": rows,
                    "holder": batch["holder"].take(rows),
                    **_hashes_to_columns(hashes),
                }
            )
            distinct = line_hashes.group_by(
                line_hashes.column_names, use_threads=False
            ).aggregate([])
            yield from distinct.drop_columns("row").to_batches()

    line_hashes = _prepare_documents(documents).mapInArrow(
        extract_distinct_hashes, "holder bigint, high bigint, low bigint"
    )
    counts = line_hashes.groupBy("high", "low").agg(
        count("*").alias("documents"), F.max("holder").alias("keeper")
    )
    repeated_hashes, (line_count,) = checkpoint_with_metrics(
        counts.where(col("documents") > 1), count("*")
    )

    shard_count = max(1, math.ceil(line_count / lines_per_shard))
    sharded = repeated_hashes.withColumn(
        "shard", pmod("high", lit(shard_count))
    ).groupBy("shard")
    size_expr = F.sum(sum(length(name).cast("bigint") for name in _ARRAY_TYPES))
    shards, (size_bytes,) = checkpoint_with_metrics(
        sharded.applyInArrow(_build_shard, _SHARD_SCHEMA), size_expr
    )
    release_checkpoints(repeated_hashes)
    return LineIndex(shards, shard_count, size_bytes or 0, min_length)


def _flag_lines_to_drop(
    shard: dict[str, bytes], hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
) -> np.ndarray:
    """Return a mask of the lines that are in this shard, meet `min_documents`, and are retained by another document."""
    arrays = {
        name: np.frombuffer(shard[name], dtype) for name, dtype in _ARRAY_TYPES.items()
    }
    slots = PerfectHash(arrays["level_sizes"], arrays["bits"]).slots(hashes)
    is_indexed = (slots >= 0) & (arrays["fingerprints"][slots] == hashes[:, 1])
    return (
        is_indexed
        & (arrays["counts"][slots] >= min_documents)
        & (arrays["keepers"][slots] != doc_ids)
    )


def _remove_lines(
    texts: pa.Array, lines_to_drop: Iterable[Sequence[int] | None]
) -> pa.Array:
    def clean_text(text: bytes, drop_indices: set[int]) -> tuple[bytes, int, int]:
        lines = text.split(b"\n")
        retained_lines = (
            line
            for line_number, line in enumerate(lines)
            if line_number not in drop_indices
        )
        return (
            b"\n".join(retained_lines) if drop_indices else text,
            len(lines),
            len(drop_indices),
        )

    pairs = zip(texts.cast(pa.large_binary()), lines_to_drop)
    return pa.array(
        [clean_text(text.as_py(), set(indices or ())) for text, indices in pairs],
        _CLEANED_TEXT_TYPE,
    )


def _drop_lines_broadcast(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Drop repeated lines by broadcasting the whole index, which avoids a shuffle."""
    shards_by_id = {
        shard["shard"]: shard for shard in index.shards.toArrow().to_pylist()
    }
    broadcast_shards = documents.sparkSession.sparkContext.broadcast(shards_by_id)
    shard_count = index.shard_count
    min_length = index.min_length

    @arrow_udf(from_arrow_type(_CLEANED_TEXT_TYPE))
    def clean_texts(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows, lines, hashes = _build_probes(texts, min_length)
        probe_shard_ids = hashes[:, 0].view(np.int64) % shard_count
        lines_to_drop = [[] for _ in range(len(texts))]
        for shard_id, shard in broadcast_shards.value.items():
            indices = np.flatnonzero(probe_shard_ids == shard_id)
            drop_indices = indices[
                _flag_lines_to_drop(
                    shard,
                    hashes[indices],
                    doc_ids.to_numpy()[rows[indices]],
                    min_documents,
                )
            ]
            for row, line in zip(
                rows[drop_indices].tolist(), lines[drop_indices].tolist()
            ):
                lines_to_drop[row].append(line)
        return _remove_lines(texts, lines_to_drop)

    return documents.select("doc_id", clean_texts("holder", "text").alias("cleaned"))


def _build_bloom_filter(
    index: LineIndex, min_documents: int, max_bytes: int
) -> np.ndarray:
    """Build a Bloom filter of at most `max_bytes`, with one bitmap per shard and one bit set per frequent fingerprint.

    If that allows less than one byte per shard, return a single-byte filter that matches everything.
    """
    bytes_per_shard = (
        min(max_bytes, index.size_bytes // _INDEX_BYTES_PER_BLOOM_BYTE)
        // index.shard_count
    )
    if bytes_per_shard < 1:
        return np.full((1, 1), 0xFF, np.uint8)

    def build_bitmap(fingerprints: bytes, counts: bytes) -> bytes:
        is_frequent = np.frombuffer(counts, _ARRAY_TYPES["counts"]) >= min_documents
        bits = np.zeros(8 * bytes_per_shard, bool)
        bits[
            np.frombuffer(fingerprints, _ARRAY_TYPES["fingerprints"])[is_frequent]
            % len(bits)
        ] = True
        return np.packbits(bits, bitorder="little").tobytes()

    @arrow_udf("binary")
    def build_bitmaps(fingerprints: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.array(
            map(build_bitmap, fingerprints.to_pylist(), counts.to_pylist()), pa.binary()
        )

    bloom_filter = np.zeros((index.shard_count, bytes_per_shard), np.uint8)
    for shard_id, bitmap in index.shards.select(
        "shard", build_bitmaps("fingerprints", "counts")
    ).collect():
        bloom_filter[shard_id] = np.frombuffer(bitmap, np.uint8)
    return bloom_filter


def _apply_bloom_filter(probes: _LineProbes, bloom_filter: np.ndarray) -> _LineProbes:
    """Return the probes that match the Bloom filter: all frequent lines, plus a few false positives."""
    shard_count, bytes_per_shard = bloom_filter.shape
    byte, bit = np.divmod(probes.hashes[:, 1] % (8 * bytes_per_shard), 8)
    is_match = (
        bloom_filter[probes.hashes[:, 0].view(np.int64) % shard_count, byte] >> bit & 1
        == 1
    )
    return _LineProbes(*(values[is_match] for values in probes))


def _drop_lines_sharded(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int,
    max_bloom_bytes: int,
    probes_per_task: int,
) -> DataFrame:
    """Drop repeated lines by shuffling Bloom-filtered probes to their shards and attaching the flagged line numbers.

    Text is never shuffled. A shard with many probes is replicated across several tasks to mitigate skew.
    """
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, min_documents, max_bloom_bytes)
    )
    min_length = index.min_length

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, hashes = _apply_bloom_filter(
                _build_probes(batch["text"], min_length), bloom_filter.value
            )
            source_columns = {
                name: batch[name].take(rows) for name in ("holder", "address")
            }
            yield pa.record_batch(
                {**source_columns, "line": lines, **_hashes_to_columns(hashes)}
            )

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        positions = shard_probes.select(["address", "line"])
        if not len(shard_probes) or not len(shard):
            return positions[:0]
        (arrays,) = shard.to_pylist()
        return positions.filter(
            _flag_lines_to_drop(
                arrays,
                _hashes_from_table(shard_probes),
                shard_probes["holder"].to_numpy(),
                min_documents,
            )
        )

    @arrow_udf(from_arrow_type(_CLEANED_TEXT_TYPE))
    def clean_texts(texts: pa.Array, lines_to_drop: pa.Array) -> pa.Array:
        return _remove_lines(texts, lines_to_drop.to_pylist())

    checkpointed = CheckpointedRows(documents)
    position_schema = "address bigint, line bigint"
    texts = checkpointed.select("holder", "text")
    probes = texts.mapInArrow(
        generate_probes, f"holder bigint, {position_schema}, high bigint, low bigint"
    )
    probes = checkpoint(
        probes.withColumn("shard", pmod("high", lit(index.shard_count)))
    )
    replica_counts = checkpoint(
        probes.groupBy("shard").agg(ceil(count("*") / probes_per_task).alias("copies"))
    )
    salted_probes = lookup(probes, replica_counts, ["shard"]).withColumn(
        "copy", pmod(xxhash64("address", "line"), "copies")
    )
    replica_id = explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    shards = (
        index.shards.join(replica_counts, "shard")
        .select(*index.shards.columns, replica_id)
        .groupBy("shard", "copy")
    )
    flagged_lines = (
        salted_probes.drop("copies")
        .groupBy("shard", "copy")
        .cogroup(shards)
        .applyInArrow(probe_shard, position_schema)
    )
    lines_to_drop = flagged_lines.groupBy("address").agg(
        collect_list("line").alias("dropped")
    )
    return checkpointed.with_results(lines_to_drop).select(
        "doc_id", clean_texts("text", "dropped").alias("cleaned")
    )


def drop_repeated_lines(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int = 3,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Remove repeated lines, returning `doc_id`, the cleaned `text`, the original `n_lines` and `n_dropped` per row.

    A line is dropped if its key has a count of at least `min_documents` in `index`, except in the document with the
    largest id, which retains all its occurrences. An index within `max_broadcast_bytes` is broadcast. Otherwise a Bloom
    filter of at most that size is broadcast, the documents are checkpointed to shared storage, and matching probes are
    shuffled to the shards. Both strategies give the same result and neither shuffles text. The probability of a false
    match is 2**-64.

    Texts may be of any length, and a null or empty text counts as one empty line. Every row counts as a document,
    including duplicates, and a null id sorts before all others. Other columns are ignored. Empty input returns no rows.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    if index.size_bytes <= max_broadcast_bytes:
        cleaned = _drop_lines_broadcast(
            _prepare_documents(documents), index, min_documents
        )
    else:
        cleaned = _drop_lines_sharded(
            _prepare_documents(documents),
            index,
            min_documents,
            max_broadcast_bytes,
            probes_per_task,
        )
    return cleaned.select("doc_id", "cleaned.*")


def repeated_line_report(
    spark: SparkSession, data_dir: str, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Report the number of boilerplate lines dropped from each document and the SHA-256 of its remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cleaned = drop_repeated_lines(
        documents, build_line_index(documents, min_length), min_documents
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
