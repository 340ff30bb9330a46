"""Join cardinality and referential integrity checks that use key counts instead of a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloom.functions.aggregates import total
from driftloom.operators.joins import key_counts


def join_cardinality(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return one row with the cardinality and row counts of a null-safe join on ``on``.

    ``cardinality`` is ``1:1``, ``1:many``, ``many:1`` or ``many:many``. ``inner_rows`` is exact,
    and null only if it overflows a bigint.
    """
    left_rows = F.col("left_rows")
    right_rows = F.col("right_rows")
    max_counts = [
        F.coalesce(F.max(count), F.lit(0)) for count in (left_rows, right_rows)
    ]
    cardinalities = [F.when(count > 1, "many").otherwise("1") for count in max_counts]
    n_pairs = left_rows.cast("decimal(19,0)") * right_rows
    return key_counts(left, right, on).agg(
        max_counts[0].alias("max_left_rows"),
        max_counts[1].alias("max_right_rows"),
        F.concat_ws(":", *cardinalities).alias("cardinality"),
        total(n_pairs).try_cast("bigint").alias("inner_rows"),
        total(F.when(right_rows == 0, left_rows)).alias("left_only_rows"),
        total(F.when(left_rows == 0, right_rows)).alias("right_only_rows"),
    )


def find_orphan_keys(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null value of ``column`` missing from the parent, with its ``n_rows``."""
    parent_keys = parent.select(F.col(parent_column).alias(column))
    counts = key_counts(child.filter(F.isnotnull(column)), parent_keys, [column])
    return counts.filter(F.col("right_rows") == 0).select(
        column, F.col("left_rows").alias("n_rows")
    )
