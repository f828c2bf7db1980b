"""Pack tokenised documents into as few training sequences as possible, splitting only those that exceed the capacity.

Spark aggregates the corpus into a histogram of chunk lengths, and `configuration_lp` builds a packing plan from that
alone. Each chunk is then assigned a slot in the plan by its index among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    when,
)

from shelfspark.llm.batches import split_at_offsets, runs
from shelfspark.llm.configuration_lp import (
    Configuration,
    round_solution,
    solve_fractional,
)
from shelfspark.llm.documents import (
    repartition_for_python,
    read_corpus_table,
    sanitize_utf8,
)
from shelfspark.llm.tokens import load_vocabulary, encode_texts
from shelfspark.operators.pinned import CheckpointedRows
from shelfspark.operators.ranking import with_contiguous_index
from shelfspark.scratch import checkpoint
from shelfspark.session import register_pickle_by_value

register_pickle_by_value(__name__)

SEQUENCE_CAPACITY = 1024
EOS_TOKEN_ID = 2

_RUN_COLUMNS = (
    "run_length",
    "first_number",
    "end_number",
    "first_sequence",
    "copies",
    "first_offset",
)


def _pieces(
    doc_ids: pa.Array, token_id_lists: pa.Array, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    token_counts = token_id_lists.value_lengths().to_numpy()
    token_ids = np.insert(
        token_id_lists.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
    ).astype("<u4", copy=False)
    doc_indices, chunk_indices = runs(token_counts // capacity + 1)
    ends = token_counts[doc_indices] % capacity + 1 + chunk_indices * capacity
    lengths = np.minimum(ends, capacity)
    columns = {
        "piece": chunk_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    packed_ids = split_at_offsets(
        token_ids.view(np.uint8), 4 * np.cumsum([0, *lengths])
    ).cast(pa.binary())
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), **columns, "ids": packed_ids}
    )


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append `eos_token_id`, and split the result into chunks.

    Returns `doc_id`, the zero-based chunk index `piece`, `start`, `length` and `ids` (little-endian uint32). A document
    longer than `capacity` tokens is split into a shorter first chunk followed by full chunks. A null or empty text
    produces only the EOS token. Every row counts as a document, including duplicates and rows with a null id. Other
    columns are ignored. Empty input returns no rows.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_id_lists in encode_texts(batch["text"], vocabulary.value):
                yield _pieces(doc_ids, token_id_lists, capacity, eos_token_id)
                doc_ids = doc_ids[len(token_id_lists) :]
        # The Python worker is reused across tasks and would otherwise hold the dictionaries' memory in later stages.
        pa.default_memory_pool().release_unused()

    texts = repartition_for_python(
        documents.select(
            col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
        )
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in chunks.groupBy(length_bucket).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}")
    return demand


def _plan_to_placement_table(plan: Mapping[Configuration, int]) -> pa.Table:
    """Map index ranges of equal-length chunks to consecutive sequences, with `copies` adjacent chunks in each."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for configuration, sequence_count in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(configuration).items():
            first_index = assigned_counts[length]
            assigned_counts[length] += copies * sequence_count
            rows.append(
                (
                    length,
                    first_index,
                    assigned_counts[length],
                    first_sequence,
                    copies,
                    offset,
                )
            )
            offset += copies * length
        first_sequence += sequence_count
    return pa.table(
        dict(
            zip(_RUN_COLUMNS, np.array(rows, np.int64).reshape(-1, len(_RUN_COLUMNS)).T)
        )
    )


def _assign_sequence_offsets(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to checkpointed chunks. Indexing shuffles the rows, so keep them narrow."""
    demand = _length_histogram(chunks, capacity)
    # The capacity bounds the solver's iterations, and therefore the plan's row count, however many chunks there are.
    plan = broadcast(
        chunks.sparkSession.createDataFrame(
            _plan_to_placement_table(round_solution(solve_fractional(demand), demand))
        )
    )

    wrapped = chunks.select("doc_id", "piece", "length", struct("*").alias("row"))
    index = col("number")
    length = col("length")
    copies = col("copies")
    join_condition = (
        (length == col("run_length"))
        & (index >= col("first_number"))
        & (index < col("end_number"))
    )
    index_in_run = index - col("first_number")
    return (
        with_contiguous_index(wrapped, "number", ["length"], ["doc_id", "piece"])
        .join(plan, join_condition)
        .select(
            "row.*",
            (col("first_sequence") + call_function("div", index_in_run, copies)).alias(
                "sequence_id"
            ),
            (col("first_offset") + index_in_run % copies * length).alias("offset"),
        )
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence, starting at 0 with no gaps.

    Requires `doc_id`, `piece` and a `length` from 1 to `capacity`. Chunks of equal length are interchangeable, so ties
    and duplicates each get their own slot. Existing `sequence_id` or `offset` columns are replaced and other columns
    are preserved. Empty input returns no rows. Sequences with the same configuration have adjacent ids, so shuffle
    them before training.

    Only the three required columns are shuffled. Token ids are checkpointed once, and placements are attached later.
    """
    checkpointed = CheckpointedRows(chunks.drop("sequence_id", "offset"))
    placements = _assign_sequence_offsets(
        checkpointed.select("doc_id", "piece", "length"), capacity
    )
    return checkpointed.with_results(
        placements.select("address", "sequence_id", "offset")
    )


def build_training_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_chunks` output by `sequence_id` into `ids`, `doc_ids` and chunk `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", concatenated_ids, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def build_packing_manifest(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenise and pack the documents, replacing each chunk's token ids with the checksum `ids_crc32`."""
    chunks = tokenize_into_chunks(documents, tokenizer_path, capacity)
    return _assign_sequence_offsets(
        checkpoint(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")), capacity
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each chunk."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path, capacity
    )
