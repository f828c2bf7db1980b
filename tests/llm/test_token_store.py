import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id
from tokenizers import Tokenizer

from shelfspark.llm.token_store import (
    TOKENIZER_FILE,
    StripeLayout,
    TokenStore,
    stored_token_ids,
)
from shelfspark.llm.tokens import load_vocabulary
from shelfspark.llm.word_tokens import WordEncoder, is_word_level_bpe
from shelfspark.sources import files
from tests.llm.support import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns
from tests.support.tables import make_df, collect_tuples


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def plain_ids():
    return reference_encoder(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def forgetful_encoder():
    return WordEncoder(load_vocabulary(tokenizer_path()), remembered_words=50)


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Return a store of two multi-stripe ORC files with the even doc ids below 24,000, and the texts by doc id."""
    texts = {2 * i: prose(i % 500, 40) for i in range(12_000)}
    store = TokenStore(spark, str(tmp_path_factory.mktemp("striped")))
    store.write(
        make_df(DOCUMENT_SCHEMA, list(texts.items())[::-1]),
        layout=StripeLayout(stripe_bytes=1 << 17),
        parts=2,
    )
    return store, texts


def count_scanned_rows(df):
    """Run the query and return the number of rows decoded by the ORC reader."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "orc" in scan.nodeName()
    )


def test_stored_token_ids_match_reference_tokenizer(
    spark, corpus_dir, texts, plain_ids
):
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in sorted(texts.items())]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert collect_tuples(stored_token_ids(spark, corpus_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(encoded, offsets)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \t\n\x0b\x1c\x85\xa0'sS1.eΣİ́가")
            | st.characters(codec="utf-8")
        )
    )
)
def test_cached_word_encoding_matches_full_text_encoding(
    forgetful_encoder, plain_ids, batch
):
    encoded = [
        ids
        for chunk in forgetful_encoder.encode(pa.array(batch, pa.string()))
        for ids in chunk.to_pylist()
    ]
    assert encoded == [plain_ids(text)[:-1] for text in batch]


def test_word_encoding_matches_reference_for_every_token_and_latin_letter(
    forgetful_encoder, plain_ids
):
    tokens = [
        token.removesuffix("</w>")
        for token in Tokenizer.from_file(tokenizer_path()).get_vocab()
    ]
    text = " ".join(
        f"{subword} {subword}s" for subword in [*tokens, *map(chr, range(0x250))]
    )
    assert next(forgetful_encoder.encode(pa.array([text]))).to_pylist() == [
        plain_ids(text)[:-1]
    ]


def test_whitespace_preserving_tokenizer_skips_word_level_encoding(spark, tmp_path):
    name = "byte_bpe_50k.json"
    text = "Two  spaces\n\nand lines"
    assert is_word_level_bpe(Tokenizer.from_file(tokenizer_path()))
    assert not is_word_level_bpe(Tokenizer.from_file(tokenizer_path(name)))
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(text), tokenizer_path(name))
    assert collect_tuples(store.read(), "ids") == [(reference_encoder(name)(text),)]


def test_pyarrow_reads_sorted_documents_across_multiple_stripes(striped, plain_ids):
    store, texts = striped
    orc_files = [
        pyarrow.orc.ORCFile(path)
        for path in sorted(Path(store.tokens_path).glob("*.orc"))
    ]
    assert len(orc_files) == 2 and all(
        file.nstripes > 1 and file.row_index_stride == 1000 for file in orc_files
    )
    table = pa.concat_tables(file.read(["doc_id", "ids"]) for file in orc_files)
    assert table["doc_id"].to_pylist() == list(texts)
    assert table["ids"][-1].as_py() == plain_ids(texts[23_998])


def test_token_ids_are_run_length_encoded_and_doc_ids_have_row_index_and_bloom_filter(
    spark, striped
):
    _, path = files.resolve_path(
        spark, str(next(Path(striped[0].tokens_path).glob("*.orc")))
    )
    orc = getattr(spark._jvm, "org.apache.orc.OrcFile")
    reader = orc.createReader(path, orc.readerOptions(spark._jsc.hadoopConfiguration()))
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    doc_id_col = reader.getSchema().findSubtype("doc_id").getId()
    token_col = reader.getSchema().getMaximumId()
    streams = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == doc_id_col
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= streams
    assert footer.getColumns(token_col).getKind().name() == "DIRECT_V2"


def test_files_are_split_across_partitions_by_stripe(striped, spark_setting):
    spark_setting("spark.sql.files.maxPartitionBytes", "32k")
    partition_counts_df = (
        striped[0]
        .read()
        .select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    counts = [count for _, count in collect_tuples(partition_counts_df)]
    assert len(counts) > 2 and sum(counts) == 12_000


def test_point_lookup_scans_one_file_and_one_row_group(
    striped, plain_ids, spark_setting
):
    spark_setting("spark.sql.adaptive.enabled", "false")
    store, texts = striped
    result_df = store.documents([3000])
    assert collect_tuples(result_df, "doc_id", "ids") == [
        (3000, plain_ids(texts[3000]))
    ]
    assert sum(path.endswith(".orc") for path in result_df.inputFiles()) == 1
    assert 0 < count_scanned_rows(result_df) <= 1000
    # An odd id is within a row group's min/max range, so only the Bloom filter can prune that row group.
    assert count_scanned_rows(store.documents([3001])) == 0
    assert store.documents([]).isEmpty() and store.documents([-5]).isEmpty()


def test_token_range_read_spans_documents_and_files(striped, plain_ids, spark_setting):
    spark_setting("spark.sql.adaptive.enabled", "false")
    store, texts = striped
    ids_by_text = {text: plain_ids(text) for text in set(texts.values())}
    stream = [token for text in texts.values() for token in ids_by_text[text]]
    file_boundary = collect_tuples(store.manifest(), "start")[1][0]
    for start, end in [
        (0, 1),
        (file_boundary - 300, file_boundary + 300),
        (len(stream) - 5, len(stream) + 9),
        (7, 7),
    ]:
        slices = collect_tuples(store.stretch(start, end), "start", "ids")
        assert [token for _, ids in slices for token in ids] == stream[start:end]
    assert 0 < count_scanned_rows(store.stretch(300_000, 300_100)) <= 2000


def test_handles_nulls_duplicate_rows_ties_and_column_name_collisions(
    spark, tmp_path, plain_ids
):
    rows = [
        (None, "no id"),
        (5, "again"),
        (-1, None),
        (5, "again"),
        (5, "other text"),
        (2, ""),
    ]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        with_clashing_columns(make_df(DOCUMENT_SCHEMA, rows)).withColumn(
            "part", lit("x")
        ),
        parts=3,
    )
    stored = collect_tuples(store.read(), "start", "doc_id", "ids")
    assert [doc_id for _, doc_id, _ in stored] == [-1, 2, 5, 5, 5, None]
    assert sorted(ids for *_, ids in stored) == sorted(
        plain_ids(text) for _, text in rows
    )
    assert [start for start, *_ in stored] == list(
        accumulate((len(ids) for *_, ids in stored[:-1]), initial=0)
    )


def test_incomplete_store_raises_and_empty_input_writes_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read()
    store.write(documents())
    assert store.read().isEmpty() and store.stretch(0, 10).isEmpty()
