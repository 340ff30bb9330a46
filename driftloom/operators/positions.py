"""Row numbering in a given sort order, plus positional slices, joins and splits."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.functions.conditions import Condition, first_match
from driftloom.functions.draws import uniform
from driftloom.functions.numeric import clip, floor_divide
from driftloom.operators.joins import merge
from driftloom.operators.ordering import Ordering, Running
from driftloom.operators.selection import rows_by_condition

POSITION = "row_position"
ROW_COUNT = "row_count"


def with_position(df: DataFrame, ordering: Ordering | Sequence[str]) -> DataFrame:
    """Add a consecutive, 0-based ``row_position`` and the total ``row_count``.

    ``ordering`` is either a list of sort columns or a precomputed :class:`Ordering`.
    """
    if not isinstance(ordering, Ordering):
        ordering = Ordering.measure(df, ordering)
    one = F.lit(1)
    counts = {POSITION: Running("sum", one), ROW_COUNT: Running("sum", one, "all")}
    return ordering.running(df, counts).withColumn(POSITION, F.col(POSITION) - 1)


def in_slice(
    start: int | None = None, stop: int | None = None, step: int = 1
) -> Column:
    """Test whether a row's position is in ``[start:stop:step]``, using Python slice semantics."""
    if step == 0:
        raise ValueError("the step of a slice cannot be 0")
    position = F.col(POSITION)
    count = F.col(ROW_COUNT)
    lower, upper = (F.lit(0), count) if step > 0 else (F.lit(-1), count - 1)

    def resolve_index(index: int | None, default: Column) -> Column:
        if index is None:
            return default
        return clip(count + index if index < 0 else F.lit(index), lower, upper)

    if step > 0:
        first = resolve_index(start, lower)
        in_range = (position >= first) & (position < resolve_index(stop, upper))
    else:
        first = resolve_index(start, upper)
        in_range = (position <= first) & (position > resolve_index(stop, lower))
    return in_range & ((position - first) % step == 0)


def at_positions(positions: Sequence[int]) -> Column:
    """Test whether a row's position is in ``positions``; negative values count from the end."""
    position = F.col(POSITION)
    indices = list(positions)
    return position.isin(indices) | (position - F.col(ROW_COUNT)).isin(indices)


@dataclass(frozen=True)
class Selector:
    """A row filter and column selection for a table.

    Attributes:
        rows: A filter condition, such as :func:`in_slice` or a predicate on labels or values.
        columns: A slice of the columns, or a list of names and indices; -1 is the last column.
    """

    rows: Condition
    columns: Sequence[str | int] | slice | None = None

    def names(self, columns: Sequence[str]) -> list[str]:
        """Return the selected names in ``columns`` order, ignoring any that are missing."""
        selected = self.columns if self.columns is not None else columns
        selected = set(columns[selected] if isinstance(selected, slice) else selected)
        return [
            name
            for i, name in enumerate(columns)
            if {name, i, i - len(columns)} & selected
        ]


def apply_selectors(
    df: DataFrame,
    selectors: Mapping[str, Selector],
    id_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return each ``selector``'s rows in one pass, nulling columns not in ``selected_columns``."""
    cases = (
        (
            F.col("selector") == name,
            F.lit(selector.names(columns)).cast("array<string>"),
        )
        for name, selector in selectors.items()
    )
    matched = rows_by_condition(
        df, {name: selector.rows for name, selector in selectors.items()}, "selector"
    )
    masked_cols = (
        F.when(F.array_contains("selected_columns", c), F.col(c)).alias(c)
        for c in columns
    )
    annotated = matched.withColumn("selected_columns", first_match(cases))
    return annotated.select("selector", *id_cols, "selected_columns", *masked_cols)


def split_label(weights: Mapping[str, float]) -> Column:
    """Return the name of the contiguous split containing a row, rounding boundaries down.

    Weights are relative, so ``{"a": 70, "b": 30}`` and ``{"a": 0.7, "b": 0.3}`` are equivalent.
    """
    exact_weights = [
        Fraction(weight).limit_denominator(10_000) for weight in weights.values()
    ]
    if not any(exact_weights) or min(exact_weights) < 0:
        raise ValueError("shares must not be negative, and one must be positive")
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    cum_weights = list(accumulate(int(weight * scale) for weight in exact_weights))
    bounds = (
        floor_divide(F.col(ROW_COUNT) * weight, cum_weights[-1])
        for weight in cum_weights
    )
    return first_match(
        (F.col(POSITION) < bound, name) for bound, name in zip(bounds, weights)
    )


def chunk_number(n_chunks: int) -> Column:
    """Return a 0-based index of contiguous, near-equal chunks; the first chunks get the remainder."""
    position = F.col(POSITION)
    count = F.col(ROW_COUNT)
    size = floor_divide(count, n_chunks)
    remainder = count % n_chunks
    in_larger_chunk = position < remainder * (size + 1)
    chunk_id = F.when(in_larger_chunk, floor_divide(position, size + 1))
    return chunk_id.otherwise(
        floor_divide(position - remainder, clip(size, lower=1))
    ).cast("int")


def split_at_random(
    df: DataFrame,
    key: str,
    weights: Mapping[str, float],
    seed: int,
    output_col: str = "split",
) -> DataFrame:
    """Randomly split rows in exact proportions, deterministically for a given seed and key set.

    Keys must be unique. Only the keys are sorted in seeded random order to find each split's upper
    bound. A row's split is then derived from its key, so the full table is never shuffled.
    """
    rand_value = uniform(key, seed)
    shuffled_keys = with_position(
        df.select(rand_value.alias("_ticket"), key), ["_ticket", key]
    )
    bounds = shuffled_keys.groupBy(split_label(weights)).agg(
        F.max("_ticket"), F.max_by(key, POSITION)
    )
    cases = [
        (
            (rand_value < max_rand)
            | ((rand_value == max_rand) & (F.col(key) <= last_key)),
            label,
        )
        for label, max_rand, last_key in sorted(
            bounds.collect(), key=lambda row: row[1:]
        )
    ]
    return df.withColumn(output_col, first_match(cases).cast("string"))


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    order_by: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Full outer join two tables on row position, padding the shorter one with nulls."""
    left, right = (with_position(df, order_by).drop(ROW_COUNT) for df in (left, right))
    return merge(left, right, [POSITION], "full", suffixes=suffixes, nulls_match=False)
