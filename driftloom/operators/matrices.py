"""Sparse matrices in coordinate (COO) format ``(i, j, v)``; omitted entries are 0."""

from collections.abc import Callable
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.functions.numeric import floor_divide
from driftloom.operators.aggregation import compute_statistics
from driftloom.operators.joins import join_lookup, join_many_to_many
from driftloom.operators.ordering import Ordering
from driftloom.operators.positions import POSITION, ROW_COUNT, with_position
from driftloom.scratch import materialize

AXES = ("i", "j")
Axis = Literal["i", "j"]
IndexRange = tuple[int | None, int | None]


def sum_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Sum entries with the same coordinates and drop those that sum to 0."""
    return entries.groupBy(*AXES).agg(F.sum("v").alias("v")).filter("v != 0")


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return matrix.selectExpr("j AS i", "i AS j", "v")


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two matrices with unique coordinates, keeping explicit zeros where terms cancel."""
    terms = join_many_to_many(
        left.selectExpr("i", "j AS k", "v AS a"),
        right.selectExpr("i AS k", "j", "v AS b"),
        ["k"],
    )
    return terms.groupBy(*AXES).agg(F.sum(F.col("a") * F.col("b")).alias("v"))


def block(
    matrix: DataFrame,
    row_range: IndexRange = (None, None),
    column_range: IndexRange = (None, None),
) -> DataFrame:
    """Return the entries within the ``[start, stop)`` index ranges; None means unbounded."""
    for axis, (start, stop) in zip(AXES, (row_range, column_range)):
        if start is not None:
            matrix = matrix.filter(F.col(axis) >= start)
        if stop is not None:
            matrix = matrix.filter(F.col(axis) < stop)
    return matrix


def middle_indexes(entries: DataFrame) -> dict[str, int | None]:
    """Return the upper median of the distinct indexes on each axis (``i`` and ``j``)."""
    indexes = entries.unpivot([], list(AXES), "axis", "index")
    ranked = with_position(
        indexes.distinct(), Ordering.measure(indexes, ["index"], ["axis"])
    )
    medians = ranked.filter(F.col(POSITION) == floor_divide(ROW_COUNT, 2))
    return compute_statistics(
        medians,
        {axis: F.max(F.when(F.col("axis") == axis, F.col("index"))) for axis in AXES},
    )


def reshape(
    matrix: DataFrame, n_cols: int, new_n_cols: int, n_rows: int | None = None
) -> DataFrame:
    """Reshape a matrix from ``n_cols`` to ``new_n_cols`` columns in row-major order.

    The new ``i`` is a bigint, unless reshaping a matrix with ``n_rows`` rows would overflow it.
    In that case it is a ``decimal(38,0)``, which is exact for any pair of 64-bit indexes.
    """
    overflows_bigint = n_rows is not None and n_rows * n_cols > new_n_cols * 2**63
    # Spark's integer division returns a bigint, so divide only the remainder to avoid overflow.
    quotient, remainder = divmod(n_cols, new_n_cols)
    i = F.col("i").cast("decimal(19,0)")
    offset = i * remainder + F.col("j")
    new_i = i * F.lit(Decimal(quotient)) + floor_divide(offset, new_n_cols)
    return matrix.select(
        new_i.cast("decimal(38,0)" if overflows_bigint else "bigint").alias("i"),
        F.pmod(offset, F.lit(new_n_cols)).cast("bigint").alias("j"),
        "v",
    )


def combine_along(
    matrix: DataFrame,
    vector: DataFrame,
    axis: Axis,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each stored entry with the element of vector ``(axis, v)`` for its row or column."""
    joined = join_lookup(
        matrix, vector.select(axis, F.col("v").alias("_operand")), [axis]
    )
    return joined.select(*AXES, combine(F.col("v"), F.col("_operand")).alias("v"))


def reduce_along(
    matrix: DataFrame, axis: Axis, aggregate: Callable[[str], Column]
) -> DataFrame:
    """Aggregate the stored entries of each row (``i``) or column (``j``) to ``(axis, v)``."""
    return matrix.groupBy(axis).agg(aggregate("v").alias("v"))


def softmax_along(matrix: DataFrame, axis: Axis) -> DataFrame:
    """Apply a numerically stable softmax to the stored entries of each row or column."""
    maxima = reduce_along(matrix, axis, F.max)
    # Materialise because AQE does not split a skewed join that feeds a groupBy on the join key.
    exp_values = materialize(
        combine_along(matrix, maxima, axis, lambda v, v_max: F.exp(v - v_max))
    )
    return combine_along(
        exp_values, reduce_along(exp_values, axis, F.sum), axis, F.try_divide
    )
