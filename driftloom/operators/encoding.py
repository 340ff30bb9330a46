"""Categorical encoding. For a fixed ordinal mapping, see ``conditions.lookup``."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.operators.aggregation import summarize
from driftloom.operators.ordering import Ordering, Running
from driftloom.scratch import checkpoint


def fit_levels(df: DataFrame, column: str, drop_first: bool = False) -> DataFrame:
    """Return a column's distinct non-null values, each with its ``position`` in ascending order."""
    position = (F.col("code") - int(drop_first)).cast("int").alias("position")
    return (
        build_value_dictionary(df, column)
        .select(position, column)
        .filter("position >= 0")
    )


def one_hot_columns(column: str, levels: Sequence[Any]) -> dict[str, Column]:
    """Return a boolean ``<column>_<level>`` per level; all are false for any other value."""
    return {
        f"{column}_{level}".replace("-", "_"): F.col(column).eqNullSafe(level)
        for level in levels
    }


def with_one_hot(
    df: DataFrame, column: str, levels: DataFrame, output_column: str
) -> DataFrame:
    """Add a one-hot array over the levels from :func:`fit_levels`; other values get all zeros."""
    size = levels.count()
    one_hot_sql = f"concat(array_repeat(0, _level), array(1), array_repeat(0, {size - 1} - _level))"
    indexed = df.join(
        levels.select(column, F.col("position").alias("_level")), column, "left"
    )
    vector = F.expr(f"coalesce({one_hot_sql}, array_repeat(0, {size}))")
    return indexed.select(*df.columns, vector.alias(output_column))


def target_means(
    df: DataFrame, column: str, target: str, output_column: str
) -> DataFrame:
    """Return a target encoding table with the mean per non-null level as ``output_column``."""
    return summarize(df, [column], {output_column: F.avg(target)})


def build_value_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value with ``code``, count ``n``, ``share`` and ``frequency_rank``.

    Codes are 0-based in value order. Ranks are 1-based by descending count, ties broken by code.
    """
    counts = checkpoint(
        summarize(df, [column], {"n": F.count("*"), "_rarity": -F.count("*")})
    )
    n_values, one = counts.count(), F.lit(1)
    by_value = Ordering.measure(counts, [column], n_rows=n_values)
    by_count = Ordering.measure(counts, ["_rarity", column], n_rows=n_values)
    indexed = by_value.running(
        counts, {"_no": Running("sum", one), "_n": Running("sum", "n", "all")}
    )
    return by_count.running(indexed, {"frequency_rank": Running("sum", one)}).select(
        column,
        (F.col("_no") - 1).alias("code"),
        "n",
        (F.col("n") / F.col("_n")).alias("share"),
        "frequency_rank",
    )


def replace_with_codes(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Replace a column's values with their dictionary codes, preserving nulls."""
    codes = dictionary.select(column, F.col("code").alias("_code"))
    return (
        df.join(codes, column, "left")
        .withColumn(column, F.col("_code"))
        .select(*df.columns)
    )
