"""Window functions that scale to groups of any size.

A standard window processes each group in one task, or the entire table if it is unpartitioned.
This module range-partitions oversized groups into blocks using sampled boundaries. Each block is
windowed independently, and a small table of block totals carries results across blocks.

The boundaries are literals in the query plan, so block assignment is deterministic under
recomputation and failed tasks can be retried safely.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from driftloom.functions.columns import ColumnOrName, quoted
from driftloom.functions.numeric import floor_divide
from driftloom.operators.joins import join_null_safe
from driftloom.session import deal, get_max_task_rows

BLOCK = "_block"
# Caps the sample, the boundaries and the broadcast table of block totals regardless of input size.
MAX_BLOCKS = 16_384
SAMPLES_PER_BLOCK = 24

_BOUNDARY_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Running:
    """A running aggregate of the non-null values within a group.

    Attributes:
        function: ``sum``, ``min``, ``max``, or ``nearest`` for the value closest to the row.
        value: The column to aggregate.
        span: The window frame. ``through`` covers the preceding rows and the current row, while
            ``before`` excludes the current row. ``onward`` and ``after`` are the equivalents for
            following rows, and ``all`` covers the entire group.
    """

    function: Literal["sum", "min", "max", "nearest"]
    value: ColumnOrName
    span: Literal["through", "before", "onward", "after", "all"] = "through"

    @property
    def backward(self) -> bool:
        """Whether the aggregate starts at the end of the group."""
        return self.span in ("onward", "after")

    def over(self, by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a standard window expression."""
        # Spark recomputes a frame starting at the current row for every row. Reversing the sort
        # order turns it into an expanding frame.
        sort_cols = map(F.desc if self.backward else F.asc, order_by)
        end = {"before": -1, "after": -1, "all": Window.unboundedFollowing}.get(
            self.span, 0
        )
        window = (
            Window.partitionBy(*by)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, end)
        )
        if self.function == "nearest":
            return F.last(self.value, ignorenulls=True).over(window)
        return getattr(F, self.function)(self.value).over(window)

    def block_total(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate that a block contributes to other blocks."""
        if self.function != "nearest":
            return getattr(F, self.function)(self.value)
        agg_func = F.min_by if self.backward else F.max_by
        return agg_func(
            self.value, F.when(F.isnotnull(self.value), F.struct(*order_by))
        )

    def across_blocks(self, total_col: str) -> "Running":
        """Return the aggregate over block totals that computes each block's carry-over value."""
        span = {"through": "before", "onward": "after"}.get(self.span, self.span)
        return Running(self.function, total_col, span)

    def combine(self, local: Column, carryover: Column) -> Column:
        """Merge the block-local result with the carry-over from other blocks."""
        if self.span == "all":
            return F.coalesce(carryover, local)
        if self.function == "sum":
            return F.coalesce(carryover + local, carryover, local)
        merge_func = {"min": F.least, "max": F.greatest, "nearest": F.coalesce}[
            self.function
        ]
        return merge_func(local, carryover)


@dataclass(frozen=True)
class BlockBoundary:
    """A block's inclusive lower bound: its group hash, and its group and sort keys as JSON."""

    group_hash: int
    place: str


@dataclass(frozen=True)
class Ordering:
    """An ascending sort order within groups, with boundaries that split large groups into blocks.

    The boundaries (``fences``) and ``n_rows``, which sets the task count, affect only
    partitioning. An ordering measured on a cheap scan can therefore be reused on a derived table,
    for example after deduplication or computing value counts.
    """

    order_by: Sequence[str]
    by: Sequence[str] = ()
    fences: Sequence[BlockBoundary] = ()
    n_rows: int = 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        by: Sequence[str] = (),
        n_rows: int | None = None,
    ) -> "Ordering":
        """Count rows unless ``n_rows`` is given, and sample boundaries if above the per-task limit."""
        max_task_rows = get_max_task_rows(df.sparkSession)
        n_rows = df.count() if n_rows is None else n_rows
        if n_rows <= max_task_rows:
            return cls(order_by, by, n_rows=n_rows)
        block_rows = max(max_task_rows / 2, n_rows / MAX_BLOCKS)
        boundaries = _sample_block_boundaries(df, order_by, by, block_rows)
        if by and 2 * block_rows <= max_task_rows:
            # A group with only one boundary is smaller than two blocks and needs no splitting.
            boundaries = [
                curr
                for prev, curr in pairwise(boundaries)
                if curr.group_hash == prev.group_hash
            ]
        return cls(order_by, by, boundaries, n_rows)

    def running(self, df: DataFrame, columns: Mapping[str, Running]) -> DataFrame:
        """Add running aggregates. The rows are shuffled once, by group and block."""
        if not self.fences:
            return deal(df, self.by, self.n_rows).withColumns(
                {
                    name: agg.over(self.by, self.order_by)
                    for name, agg in columns.items()
                }
            )
        block_keys = [*self.by, BLOCK]
        carryover = self._carried(
            df, {f"_carried_{name}": agg for name, agg in columns.items()}
        )
        results = {
            name: agg.combine(
                agg.over(block_keys, self.order_by), F.col(f"_carried_{name}")
            )
            for name, agg in columns.items()
        }
        partitioned = deal(self._with_block(df), block_keys, self.n_rows)
        joined = join_null_safe(partitioned, F.broadcast(carryover), block_keys, "left")
        return joined.withColumns(results).drop(
            BLOCK, *(f"_carried_{name}" for name in columns)
        )

    def sliding(
        self,
        df: DataFrame,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int,
        after: int = 0,
        position: str | None = None,
    ) -> DataFrame:
        """Add window expressions over at most ``before`` preceding and ``after`` following rows.

        ``columns`` takes an ordered window and returns the expressions. Large groups are split
        into pages of consecutive rows, each padded with overlapping rows from adjacent pages.
        ``position`` optionally names an existing column of per-group row numbers.
        """
        if not self.fences:
            window = Window.partitionBy(*self.by).orderBy(*self.order_by)
            return deal(df, self.by, self.n_rows).withColumns(dict(columns(window)))
        if position is None:
            position = "_position"
            df = self.running(df, {position: Running("sum", F.lit(1))})
        page_rows = max(get_max_task_rows(df.sparkSession) // 2, before + after, 1)

        def get_page(offset: int) -> Column:
            return floor_divide(F.col(position) + offset, page_rows)

        paged = df.withColumn(
            "_page", F.explode(F.sequence(get_page(-after), get_page(before)))
        )
        window = Window.partitionBy(*self.by, "_page").orderBy(position)
        is_primary_page = F.col("_page") == get_page(0)
        windowed = deal(paged, [*self.by, "_page"], self.n_rows).withColumns(
            dict(columns(window))
        )
        return windowed.filter(is_primary_page).drop("_page", "_position")

    def _is_cut(self) -> Column:
        hashes = ", ".join(
            map(str, sorted({boundary.group_hash for boundary in self.fences}))
        )
        return F.expr(f"{_group_hash(self.by)} IN ({hashes})")

    def _with_block(self, df: DataFrame) -> DataFrame:
        """Add the block ID: the number of boundaries at or before the row, or 0 in unsplit groups.

        The binary search is unrolled into one projection per level so that Spark can use codegen.
        """
        key_schema = df.select(*self.by, *self.order_by).schema
        sort_key = F.when(self._is_cut(), F.struct(*key_schema.names))
        df = df.withColumns({"_place": sort_key, BLOCK: F.lit(0)})
        for level in reversed(range(len(self.fences).bit_length())):
            step = 1 << level
            pivots = ",".join(
                boundary.place for boundary in self.fences[step - 1 :: 2 * step]
            )
            pivot = F.get(
                F.from_json(
                    F.lit(f"[{pivots}]"), ArrayType(key_schema), _BOUNDARY_JSON_OPTIONS
                ),
                BLOCK,
            )
            next_bit = F.when(pivot <= F.col("_place"), 1).otherwise(0)
            df = df.withColumn(BLOCK, 2 * F.col(BLOCK) + next_bit)
        return df.drop("_place")

    def _carried(self, df: DataFrame, columns: Mapping[str, Running]) -> DataFrame:
        """Return the carry-over from other blocks for each block of the split groups.

        Each boundary belongs to one group, so the result has at most two rows per boundary.
        """
        totals = (
            self._with_block(df.filter(self._is_cut()))
            .groupBy(*self.by, BLOCK)
            .agg(
                *(
                    agg.block_total(self.order_by).alias(name)
                    for name, agg in columns.items()
                )
            )
        )
        return totals.withColumns(
            {
                name: agg.across_blocks(name).over(self.by, [BLOCK])
                for name, agg in columns.items()
            }
        )


def _group_hash(by: Sequence[str]) -> str:
    return f"hash({', '.join(map(quoted, by))})" if by else "0"


def _sample_block_boundaries(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str], block_rows: float
) -> list[BlockBoundary]:
    """Sample boundaries about ``block_rows`` rows apart, sorted by group and then ``order_by``."""
    fraction = min(1.0, SAMPLES_PER_BLOCK / block_rows)
    stride = min(SAMPLES_PER_BLOCK, math.ceil(block_rows))
    sort_key = F.struct(*by, *order_by)
    sample = (
        df.select(*by, *order_by)
        .sample(fraction=fraction, seed=0)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_sample"))
    )
    boundaries = sample.select(
        F.inline(F.filter("_sample", lambda _, i: (i + 1) % stride == 0))
    )
    rows = boundaries.select(
        F.expr(_group_hash(by)), F.to_json(sort_key, _BOUNDARY_JSON_OPTIONS)
    ).collect()
    return [BlockBoundary(*row) for row in rows]
