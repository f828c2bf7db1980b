"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last only filter rows without modifying them. Every
stage's output is written to Parquet and read back, so losing an executor never recomputes an earlier stage.

Edge cases: the first stage drops null and blank texts. Rows are evaluated on their own text, so none is lost to a
missing or duplicate id; duplicate rows are removed by exact deduplication. The last stage packs every row it receives.
Texts are never truncated, extra columns are passed through to the last stage, and empty input produces empty output.
Ties between duplicates are broken by keeping the smallest id.
"""

import argparse
import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.decontamination import drop_contaminated
from shelfspark.llm.documents import read_corpus_table
from shelfspark.llm.exact_dedup import drop_exact_copies
from shelfspark.llm.packing import pack_chunks, tokenize_into_chunks
from shelfspark.llm.quality import drop_low_quality
from shelfspark.llm.simhash import drop_near_duplicates
from shelfspark.scratch import scratch_folder, temporary_checkpoints
from shelfspark.session import build_session
from shelfspark.sources.inputs import derive_run_id
from shelfspark.sources.versioned import VersionedTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a weakly supervised quality classifier on the documents and drop those it rejects."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk of token ids with its position in a training sequence."""
    return pack_chunks(tokenize_into_chunks(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage writes to its own subdirectory of `output_dir`, which defaults to a scratch directory. Rerunning with the
    same `output_dir` resumes from the first incomplete stage. A stage's output is keyed by a hash of the input files and
    the source of all stage functions up to it, including their parameters, so it is recomputed if any of them changes.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    run_id = derive_run_id(spark, sf_dir, "documents", "benchmark")
    for name, stage in STAGES:
        run_id = hashlib.sha256(
            f"{run_id} {inspect.getsource(stage)}".encode()
        ).hexdigest()[:16]
        stage_table = VersionedTable(spark, f"{output_dir}/{name}")
        if not stage_table.has(run_id):
            with temporary_checkpoints(spark):
                stage_table.replace(stage(spark, docs, sf_dir), run_id)
        docs = stage_table.written(run_id)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--master", help="for example 'local[8]'; leave out under spark-submit"
    )
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir",
        help="gets a folder per stage; give the same one again after a stop",
    )
    options = parser.parse_args()
    run(build_session(options.master), options.data_dir, options.output_dir)
