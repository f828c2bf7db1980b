from pathlib import Path

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from shelfspark.llm.documents import SCHEMAS
from shelfspark.sources.versioned import VersionedTable
from tests.llm.support import DOCUMENT_SCHEMA, prose, with_clashing_columns
from tests.support.stops import stopping_at
from tests.support.tables import make_arrow_table, make_df, collect_tuples

ITEM, LONG = prose(100, 20), prose(0, 20_000)
CLEAN_TEXTS = [LONG, *map(prose, range(1, 20))]
# One synthetic document for each filtering stage to remove.
REJECTED_TEXTS = [
    "BUY!! NOW!! " * 30,
    prose(1),
    f"{LONG} One more sentence.",
    f"{prose(50)} {ITEM} {prose(51)}",
]


def write_corpus(directory: Path, texts: list[str]) -> str:
    for name, rows in (
        ("documents", list(enumerate(texts))),
        ("benchmark", [(0, ITEM)]),
    ):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), directory / f"{name}.parquet"
        )
    return str(directory)


def test_each_stage_drops_expected_document_and_interrupted_run_resumes(
    spark, tmp_path
):
    data_dir = write_corpus(tmp_path, CLEAN_TEXTS + REJECTED_TEXTS[::-1])
    output_dir = f"{tmp_path}/out"
    with stopping_at(f"{output_dir}/{STAGES[1][0]}"):
        run(spark, data_dir, output_dir)
    packed_df = run(spark, data_dir, output_dir)
    assert len(list(Path(output_dir, STAGES[0][0]).iterdir())) == 1
    for n_removed, (name, _) in enumerate(STAGES[:-1], start=1):
        stage_df = VersionedTable(spark, f"{output_dir}/{name}").read()
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert collect_tuples(stage_df, "doc_id") == [
            (doc_id,) for doc_id in range(len(CLEAN_TEXTS + REJECTED_TEXTS) - n_removed)
        ]
    assert collect_tuples(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(len(CLEAN_TEXTS))
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    list(
        zip(
            dict(STAGES),
            [
                [None, 1, 1],
                [None, 1, 2],
                [None, 1, 2],
                [None, 1, 1, 2, 3],
                [None, 1, 1, 2, 3],
            ],
        )
    ),
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, stage, kept
):
    input_df = with_clashing_columns(
        make_df(
            DOCUMENT_SCHEMA,
            [(None, prose(9)), (1, prose(1)), (1, prose(1)), (2, None), (3, "")],
        )
    )
    result_df = dict(STAGES)[stage](spark, input_df, write_corpus(tmp_path, []))
    assert [doc_id for (doc_id,) in collect_tuples(result_df, "doc_id")] == kept
    assert result_df.columns == input_df.columns or stage == STAGES[-1][0]


def test_handles_empty_corpus_and_recomputes_when_input_changes(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, []), f"{tmp_path}/out").isEmpty()
    assert collect_tuples(
        run(spark, write_corpus(tmp_path, CLEAN_TEXTS[1:3]), f"{tmp_path}/out"),
        "doc_id",
    ) == [(0,), (1,)]
