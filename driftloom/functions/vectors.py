"""Arithmetic on vectors stored as ``array<double>``, one per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName, as_column
from driftloom.functions.conditions import holds


def is_complete(vector: ColumnOrName, size: int | None = None) -> Column:
    """Return whether a vector has ``size`` elements (default: at least 1) and no null or NaN."""
    values = as_column(vector).cast("array<double>")
    has_valid_size = F.size(values) > 0 if size is None else F.size(values) == size
    # When there is no NaN, array_contains returns null rather than false if any element is null.
    return holds(has_valid_size & ~F.array_contains(values, float("nan")))


def has_shape(matrix: ColumnOrName, n_rows: int, n_cols: int) -> Column:
    """Return whether a nested array is an ``n_rows`` by ``n_cols`` matrix with no null or NaN."""
    has_valid_width = F.forall(matrix, lambda row: F.size(row) == n_cols)
    return holds(has_valid_width & is_complete(F.flatten(matrix), n_rows * n_cols))


def vector_sum(vector: ColumnOrName) -> Column:
    """Sum the elements from first to last."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the dot product, or null for vectors of different lengths."""
    return vector_sum(F.zip_with(left, right, lambda a, b: a * b))


def norm(vector: ColumnOrName) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance."""
    return norm(F.zip_with(left, right, lambda a, b: a - b))


def argmax(vector: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def apply_scalar(
    vector: ColumnOrName, scalar: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(element, scalar)`` element-wise, evaluating ``scalar`` only once per row."""
    return _evaluate_once(
        scalar, lambda value: F.transform(vector, lambda x: func(x, value))
    )


def softmax(vector: ColumnOrName) -> Column:
    """Convert scores to probabilities that sum to 1, without overflow for large scores."""
    exp_scores = apply_scalar(
        vector, F.array_max(vector), lambda x, x_max: F.exp(x - x_max)
    )
    return _evaluate_once(
        exp_scores, lambda v: apply_scalar(v, vector_sum(v), lambda x, total: x / total)
    )


def linear_layer(
    vector: ColumnOrName, weights: ColumnOrName, bias: ColumnOrName
) -> Column:
    """Return ``vector @ weights + bias``, where ``weights`` has one row per vector element."""

    def add_term(sums: Column, term: Column) -> Column:
        return F.zip_with(sums, term["weights"], lambda acc, w: acc + term["x"] * w)

    terms = F.arrays_zip(
        as_column(vector).alias("x"), as_column(weights).alias("weights")
    )
    return F.aggregate(terms, bias, add_term)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row; inside a lambda it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]
