"""Row and column selection and updates by label, condition, rank or random sampling."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from driftloom.functions.columns import ColumnOrName
from driftloom.functions.conditions import (
    Condition,
    any_of,
    as_condition,
    holds,
    matching_condition_names,
)
from driftloom.functions.draws import uniform
from driftloom.operators.ordering import Ordering, Running
from driftloom.scratch import checkpoint

# Oversample by this factor, and scale the threshold by it again whenever the sample is too small.
OVERSAMPLING_MARGIN = 8


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns of the given types, such as ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    return df.columns[df.columns.index(first) : df.columns.index(last) + 1]


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that can be pushed down."""
    return df.filter(~any_of(map(F.isnull, columns))) if columns else df


def rows_with_labels(
    df: DataFrame,
    label_col: str,
    labels: Sequence[Any],
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Select ``columns`` from the rows whose label is in ``labels``."""
    return df.filter(F.col(label_col).isin(list(labels))).select(*columns)


def rows_in_label_range(
    df: DataFrame,
    label_col: str,
    first: Any,
    last: Any,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Select ``columns`` from the rows whose label is between ``first`` and ``last``, inclusive."""
    return df.filter(F.col(label_col).between(first, last)).select(*columns)


def rows_by_condition(
    df: DataFrame, conditions: Mapping[str, Condition], name: str
) -> DataFrame:
    """Return each row once per named condition it matches, in a single scan."""
    matched_df = df.filter(any_of(conditions.values()))
    return matched_df.select(
        F.explode(matching_condition_names(conditions)).alias(name), "*"
    )


def update_where(
    df: DataFrame, condition: Condition, values: Mapping[str, Any]
) -> DataFrame:
    """Update columns in the rows that match ``condition``; new columns are null in other rows."""
    predicate = as_condition(condition)
    return df.withColumns(
        {
            name: F.when(predicate, value).otherwise(
                F.col(name) if name in df.columns else None
            )
            for name, value in values.items()
        }
    )


def sort_rows(
    df: DataFrame, order_by: Sequence[str], descending: bool = False
) -> DataFrame:
    """Sort with nulls last in either direction."""
    return df.orderBy(
        *map(F.desc_nulls_last if descending else F.asc_nulls_last, order_by)
    )


def head(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order."""
    return sort_rows(df, order_by).limit(n)


def tail(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the last ``n`` rows in ascending order."""
    return sort_rows(df.orderBy(*map(F.desc_nulls_first, order_by)).limit(n), order_by)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``k`` distinct rows per group, ranked from 1.

    Spark computes a local top-k for each input partition before the shuffle. Only those candidates
    are deduplicated and ranked, so skewed groups and duplicate rows cannot overload a single task.
    """
    local_rank = F.dense_rank().over(
        Window.partitionBy(*by, "_partition").orderBy(*order_by)
    )
    candidates_df = (
        df.withColumn("_partition", F.spark_partition_id())
        .withColumn("_place", local_rank)
        .filter(F.col("_place") <= k)
        .select(*df.columns)
        .distinct()
    )
    group_rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates_df.withColumn(name, group_rank).filter(F.col(name) <= k)


def mark_highest(
    df: DataFrame, value_col: str, tie_break: Sequence[str], name: str
) -> DataFrame:
    """Flag the summary row with the highest non-null value; ties go to the lowest ``tie_break``."""
    df = checkpoint(df)
    sort_key = F.when(F.isnotnull(value_col), F.struct(-F.col(value_col), *tie_break))
    return df.withColumn(name, holds(sort_key == df.agg(F.min(sort_key)).scalar()))


def sample_rows(
    df: DataFrame, key: str, size: int, seed: int, name: str = "draw_no"
) -> DataFrame:
    """Sample exactly ``size`` distinct rows, or all if fewer, numbered from 1 in sampling order.

    Rows that share a key must be exact duplicates. The sample takes the keys with the lowest seeded
    hash, so it is independent of storage order, and only rows below a hash threshold are shuffled.
    """
    hashed_df = df.withColumn("_ticket", uniform(key, seed))
    threshold = OVERSAMPLING_MARGIN * max(size, 1) / max(df.count(), 1)
    while True:
        sampled_df = checkpoint(
            hashed_df.filter(F.col("_ticket") < threshold).distinct()
        )
        n_sampled = sampled_df.count()
        if n_sampled >= size or threshold >= 1:
            break
        threshold *= OVERSAMPLING_MARGIN
    ordering = Ordering.measure(sampled_df, ["_ticket", key], n_rows=n_sampled)
    numbered_df = ordering.running(sampled_df, {name: Running("sum", F.lit(1))})
    return numbered_df.filter(F.col(name) <= size).select(name, *df.columns)


def split_into_batches(df: DataFrame, seq_col: str, n_batches: int) -> list[DataFrame]:
    """Split a table into equal-width ranges of a non-null integer column, in ascending order."""
    [(min_seq, max_seq)] = df.agg(F.min(seq_col), F.max(seq_col)).collect()
    if min_seq is None:
        return [df]
    bounds = [
        min_seq + (max_seq - min_seq + 1) * i // n_batches for i in range(n_batches + 1)
    ]
    return [
        df.filter(F.col(seq_col).between(start, stop - 1))
        for start, stop in pairwise(bounds)
    ]
