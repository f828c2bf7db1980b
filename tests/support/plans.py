"""Helpers for inspecting shuffles and scans in the physical plans of all of a job's writes."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter


class PlanActivity(NamedTuple):
    """A job's shuffles (partitioning, column names and types), scan counts per path, and input files."""

    shuffles: list[tuple[str, set[str]]]
    scans: Counter[str]
    files: set[str]
    shuffled_types: list[str]

    def shuffles_of(self, *columns: str) -> list[str]:
        return [
            partitioning
            for partitioning, shuffled_columns in self.shuffles
            if shuffled_columns & set(columns)
        ]

    def shuffles_any(self, type_name: str) -> bool:
        """Return whether any shuffle schema contains the given type, regardless of column name or nesting."""
        return any(
            re.search(f"[:<,]{type_name}[,>]", schema) for schema in self.shuffled_types
        )

    def scans_of(self, path_part: str) -> int:
        return sum(count for path, count in self.scans.items() if path_part in path)

    def buckets_of(self, path_part: str) -> set[int]:
        return {bucket_of(path) for path in self.files if path_part in path}


def bucket_of(path: str) -> int:
    return int(path.rpartition("_")[2].partition(".")[0])


def _seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _walk_plan(plan) -> Iterator:
    yield plan
    for child in _seq_to_list(plan.children()) + _seq_to_list(plan.subqueries()):
        yield from _walk_plan(child)


def capture_plan_activity(job: Callable[[], object]) -> PlanActivity:
    """Run `job` and record each Parquet write's shuffles and scans. AQE must be disabled, as it hides plan nodes."""
    activity = PlanActivity([], Counter(), set(), [])

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **kwargs):
            for node in _walk_plan(writer._df._jdf.queryExecution().executedPlan()):
                if (name := node.nodeName()) == "Exchange":
                    activity.shuffles.append(
                        (
                            node.outputPartitioning().toString(),
                            set(node.schema().fieldNames()),
                        )
                    )
                    activity.shuffled_types.append(node.schema().catalogString())
                elif name.startswith("Scan parquet"):
                    activity.scans.update(
                        path.toString()
                        for path in _seq_to_list(node.relation().location().rootPaths())
                    )
                    activity.files.update(node.relation().location().inputFiles())
            write(writer, *args, **kwargs)

        return capture_and_write

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_capture(getattr(DataFrameWriter, method)),
            )
        job()
    return activity


def find_shuffled_scans(df: DataFrame) -> list[str]:
    """Return the paths of all Parquet scans anywhere upstream of a shuffle. AQE must be disabled."""
    exchanges = [
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]
    scans = [
        node
        for exchange in exchanges
        for node in _walk_plan(exchange)
        if node.nodeName().startswith("Scan parquet")
    ]
    return [
        path.toString()
        for scan in scans
        for path in _seq_to_list(scan.relation().location().rootPaths())
    ]
