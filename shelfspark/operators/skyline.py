"""The skyline (Pareto front) of each group: the points that no other point dominates.

Points are deduplicated first. Each group is partitioned into a quantile grid, and cells strictly dominated by an
occupied cell are pruned. The remaining points are reduced to local skylines per block, then compared exactly with the
points in cells that could dominate them. Comparisons use blocks of bounded size, so no task handles a whole group.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count
from operator import and_, ge, gt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    get,
    inline_outer,
    lit,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from shelfspark.operators.joins import lookup
from shelfspark.scratch import checkpoint, checkpoint_with_metrics, release_checkpoints

POINTS_PER_BLOCK = 1024

# Maximum number of grid cells per group.
_GRID_CELLS = 1024


class _PointSpace(NamedTuple):
    """Operations on tables of distinct points: group `keys`, a `point` array, its `cell` and minimum name (`first`)."""

    keys: list[str]
    dimensions: int
    points_per_block: int

    def _everywhere(self, compare, left: Column, right: Column) -> Column:
        return reduce(
            and_, [compare(left[axis], right[axis]) for axis in range(self.dimensions)]
        )

    def _beats(self, other: Column, point: Column) -> Column:
        return self._everywhere(ge, other["point"], point) & (other["point"] != point)

    def in_cells(self, points: DataFrame) -> DataFrame:
        """Assign each point a grid `cell`. Approximate quantiles suffice, since any grid gives the same skyline."""
        num_bins = max(int(_GRID_CELLS ** (1 / self.dimensions)), 2)
        probabilities = [i / num_bins for i in range(1, num_bins)]
        values = col("point")
        quantiles = [
            percentile_approx(values[axis], probabilities, 100)
            for axis in range(self.dimensions)
        ]
        grids = checkpoint(
            points.groupBy(*self.keys).agg(array(*quantiles).alias("cuts"))
        )
        cell = zip_with(
            "cuts",
            "point",
            lambda edges, value: F.size(F.filter(edges, lambda edge: edge < value)),
        )
        return lookup(points, grids, self.keys).withColumn("cell", cell).drop("cuts")

    def open_cells(self, points: DataFrame) -> DataFrame:
        """Return the occupied cells that no other strictly dominates, with those each weakly dominates as `reach`."""
        cell = col("cell")
        occupied = points.groupBy(*self.keys).agg(collect_set(cell).alias("occupied"))
        is_dominated = exists(
            "occupied", lambda other: self._everywhere(gt, other, cell)
        )
        reach = F.filter(
            "occupied", lambda other: self._everywhere(ge, cell, other)
        ).alias("reach")
        return (
            occupied.withColumn("cell", explode("occupied"))
            .filter(~is_dominated)
            .select(*self.keys, cell, reach)
        )

    def _blocks(
        self, points: DataFrame, keys: Sequence[str], order: Column, seed: int = 0
    ) -> DataFrame:
        block_counts = points.groupBy(*keys).agg(
            ceil(F.count("*") / self.points_per_block).alias("blocks")
        )
        joined = lookup(
            points, checkpoint(block_counts.filter(col("blocks") > 1)), keys, "left"
        )
        block_no = pmod(xxhash64("point", lit(seed)), "blocks").alias("block_no")
        block = sort_array(
            collect_list(struct(order.alias("order"), *points.drop(*keys).columns))
        )
        return joined.groupBy(*keys, block_no).agg(block.alias("block"))

    def thinned(self, points: DataFrame) -> DataFrame:
        """Drop points dominated within their block, rehashing into new blocks as long as each pass halves the count."""
        points, (size,) = checkpoint_with_metrics(points, F.count("*"))
        local_skyline = F.filter(
            "block",
            lambda x: ~exists("block", lambda other: self._beats(other, x["point"])),
        )
        cell_sum_desc = -sum(col("cell")[axis] for axis in range(self.dimensions))
        for seed in count():
            blocks = self._blocks(points, self.keys, cell_sum_desc, seed)
            candidates = blocks.select(*self.keys, inline_outer(local_skyline)).drop(
                "order"
            )
            previous_points, previous_size = points, size
            points, (size,) = checkpoint_with_metrics(candidates, F.count("*"))
            release_checkpoints(previous_points)
            if 2 * size > previous_size or size <= self.points_per_block:
                return points

    def with_first_rival(
        self, points: DataFrame, candidates: DataFrame, cells: DataFrame
    ) -> DataFrame:
        """Add `beaten_by`, the minimum name among the `candidates` that dominate each point, or null if none does."""
        by_cell = (
            lookup(candidates, cells, [*self.keys, "cell"])
            .withColumn("cell", explode("reach"))
            .drop("reach")
        )
        blocks = checkpoint(self._blocks(by_cell, [*self.keys, "cell"], col("first")))
        # Most points are dominated by one of the first few candidates, so coalesce usually skips the later chunks.
        chunks = [
            F.slice("block", 1, 8),
            F.slice("block", 9, 32),
            F.slice("block", 41, F.size("block")),
        ]
        dominators = [
            F.filter(chunk, lambda other: self._beats(other, col("point")))
            for chunk in chunks
        ]
        first_dominator = coalesce(
            *[get(matches, 0)["first"] for matches in dominators]
        )
        joined = lookup(points, blocks, [*self.keys, "cell"], "left")
        return joined.groupBy(*points.columns).agg(
            F.min(first_dominator).alias("beaten_by")
        )


def with_skyline(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    measures: Sequence[Column],
    points_per_block: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Add `beaten_by`, the minimum `name` among the group's skyline rows that dominate each row, or null if none does.

    A row dominates another if it is at least as high in all `measures` and strictly higher in one. Measures must be
    integers. Measures, keys and names must not be null.
    """
    space = _PointSpace(list(keys), len(measures), points_per_block)
    with_points = checkpoint(
        df.withColumn("point", array(*[measure.cast("bigint") for measure in measures]))
    )
    points = checkpoint(
        space.in_cells(
            with_points.groupBy(*keys, "point").agg(F.min(name).alias("first"))
        )
    )
    cells = checkpoint(space.open_cells(points))
    candidates = space.thinned(
        lookup(points, cells.drop("reach"), [*keys, "cell"], "left_semi")
    )
    compared = space.with_first_rival(candidates, candidates, cells)
    skyline = checkpoint(compared.filter(col("beaten_by").isNull()).drop("beaten_by"))
    dominators = checkpoint(
        space.with_first_rival(points, skyline, cells).select(
            *keys, "point", "beaten_by"
        )
    )
    return lookup(with_points, dominators, [*keys, "point"]).select(
        *df.columns, "beaten_by"
    )
