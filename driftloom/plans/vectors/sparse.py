"""Jobs for the sparse matrices ``a`` (samples by features) and ``b`` (features by outputs)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.operators.matrices import (
    IndexRange,
    block,
    sum_duplicate_entries,
    middle_indexes,
    multiply,
    reshape,
    softmax_along,
    transpose,
)
from driftloom.scratch import materialize
from driftloom.sources.tables import read_table


def _read_matrix_entries(
    spark: SparkSession, data_dir: str, matrix_name: str
) -> DataFrame:
    entries = read_table(spark, data_dir, "matrix_cells")
    return entries.filter(F.col("matrix") == matrix_name).drop("matrix")


@job
def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply matrix ``a`` by matrix ``b``."""
    a, b = (
        sum_duplicate_entries(_read_matrix_entries(spark, data_dir, name))
        for name in ("a", "b")
    )
    return multiply(a, b)


@job
def matrix_block_transpose(
    spark: SparkSession,
    data_dir: str,
    rows: IndexRange | None = None,
    columns: IndexRange | None = None,
) -> DataFrame:
    """Extract and transpose a submatrix of ``a``, by default the bottom-right quadrant."""
    entries = _read_matrix_entries(spark, data_dir, "a")
    if rows is None or columns is None:
        midpoints = middle_indexes(entries)
        rows = rows or (midpoints["i"], None)
        columns = columns or (midpoints["j"], None)
    return transpose(sum_duplicate_entries(block(entries, rows, columns)))


@job
def matrix_row_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row-wise softmax to the non-zero entries of matrix ``a``."""
    return softmax_along(
        materialize(sum_duplicate_entries(_read_matrix_entries(spark, data_dir, "a"))),
        "i",
    )


@job
def matrix_reshape(spark: SparkSession, data_dir: str, columns: int = 64) -> DataFrame:
    """Reshape matrix ``a`` to the given number of columns in row-major order.

    ``i`` is a bigint, or a ``decimal(38,0)`` if the row indexes would overflow 64 bits.
    """
    entries = _read_matrix_entries(spark, data_dir, "a")
    min_index, *max_indexes = entries.agg(
        F.min(F.least("i", "j")), F.max("i"), F.max("j")
    ).first()
    if (min_index or 0) < 0:
        raise ValueError(
            f"a matrix with the negative index {min_index} has no row-major layout"
        )
    n_rows, n_cols = ((max_index or 0) + 1 for max_index in max_indexes)
    return reshape(sum_duplicate_entries(entries), n_cols, columns, n_rows)
