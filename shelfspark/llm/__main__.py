"""Run one of the corpus queries on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from shelfspark.llm.decontamination import benchmark_contamination
from shelfspark.llm.exact_dedup import exact_copy_groups
from shelfspark.llm.fill_in_middle import infilling_report
from shelfspark.llm.html_extraction import page_main_texts
from shelfspark.llm.importance import importance_draw
from shelfspark.llm.line_dedup import repeated_line_report
from shelfspark.llm.packing import packed_documents
from shelfspark.llm.quality import document_quality
from shelfspark.llm.secret_scan import secret_report
from shelfspark.llm.sharding import document_shards
from shelfspark.llm.simhash import near_copy_components
from shelfspark.llm.token_store import stored_token_ids
from shelfspark.llm.toxicity import document_toxicity
from shelfspark.scratch import temporary_checkpoints
from shelfspark.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        page_main_texts,
        document_quality,
        document_toxicity,
        secret_report,
        exact_copy_groups,
        near_copy_components,
        repeated_line_report,
        benchmark_contamination,
        document_shards,
        packed_documents,
        importance_draw,
        infilling_report,
        stored_token_ids,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified by `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="shelfspark.llm", description=__doc__)
    parser.add_argument(
        "--master", help="for example 'local[8]'; leave out under spark-submit"
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="a folder of NAME.parquet tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with temporary_checkpoints(spark):
        QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
