from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from shelfspark.llm.documents import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support.tables import LazyTables, make_arrow_table


@pytest.fixture(scope="session")
def corpus_dir(spark, test_data, tmp_path_factory) -> str:
    """Write the sample corpus with the edge-case texts appended as documents and pages, and return its directory."""
    sample_tables = LazyTables(test_data / "sf0.01")
    directory = tmp_path_factory.mktemp("corpus")
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, start=1_000_000))
    extra_rows = {
        "documents": edge_cases,
        "pages": [(page_id, None, text) for page_id, text in edge_cases],
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, sample_tables[name] + extra_rows.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> LazyTables:
    return LazyTables(corpus_dir)


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Map each document ID to its text, replacing nulls with empty strings."""
    return {row["doc_id"]: row["text"] or "" for row in corpus["documents"]}


@pytest.fixture
def corpus_sql(corpus_dir):
    """Yield a function that runs a DuckDB statement on the documents table and returns the rows as dicts."""

    def run_query(connection, statement: str) -> list[dict]:
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        yield partial(run_query, connection)
