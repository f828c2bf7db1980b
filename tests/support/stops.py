"""Fault injection helpers that simulate a cluster failure during a write."""

from contextlib import contextmanager

import pytest

from shelfspark.sources import bucketed, files


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_at(table_path: str):
    """Fail the first write to the table, leaving files with no _SUCCESS marker, and assert the error propagates."""
    write_folder = files.write_folder
    write_buckets = bucketed.write_buckets

    def write_folder_or_fail(df, path, partition_by=None):
        if not path.startswith(f"{table_path}/"):
            return write_folder(df, path, partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(path, partitionBy=partition_by)
        raise SimulatedCrash(f"stopped while writing {path}")

    def write_buckets_or_fail(df, path, *bucket_args):
        if path.startswith(f"{table_path}/"):
            write_folder_or_fail(df, path)
        write_buckets(df, path, *bucket_args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped while writing"
    ):
        patch.setattr(files, "write_folder", write_folder_or_fail)
        patch.setattr(bucketed, "write_buckets", write_buckets_or_fail)
        yield
