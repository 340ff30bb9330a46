"""Grouped aggregation. For custom pandas functions, see ``group_functions``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.operators.joins import (
    join_lookup,
    join_null_safe,
    union_by_name,
    with_scalar_columns,
)
from driftloom.operators.quantiles import Quantile, aggregate_with_quantiles
from driftloom.operators.selection import filter_not_null

TOTAL_LABEL = "All"


@dataclass(frozen=True)
class Mode:
    """A column's most frequent non-null value; ties resolve to the smallest value."""

    column: str


Aggregate = Column | Quantile | Mode


def summarize(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    keep_null_keys: bool = False,
) -> DataFrame:
    """Return one row per group with the named aggregates, or a single row if ``by`` is empty.

    An aggregate is any Spark aggregate expression, a :class:`Quantile` or a :class:`Mode`. Rows
    with a null grouping key are dropped unless ``keep_null_keys`` is set.
    """
    if not keep_null_keys:
        df = filter_not_null(df, by)
    native_aggs, quantiles, modes = (
        {name: agg for name, agg in aggregates.items() if isinstance(agg, agg_type)}
        for agg_type in (Column, Quantile, Mode)
    )
    if quantiles:
        summary_df = aggregate_with_quantiles(df, by, native_aggs, quantiles)
    else:
        agg_exprs = [agg.alias(name) for name, agg in native_aggs.items()]
        summary_df = df.groupBy(*by).agg(*agg_exprs or [F.count("*")])
    for name, mode in modes.items():
        non_null_df = filter_not_null(df, [mode.column])
        counts = non_null_df.groupBy(*by, mode.column).agg(F.count("*").alias("_n"))
        mode_expr = F.min_by(mode.column, F.struct(-F.col("_n"), mode.column))
        mode_df = counts.groupBy(*by).agg(mode_expr.alias(name))
        summary_df = (
            join_null_safe(summary_df, mode_df, by, "left")
            if by
            else with_scalar_columns(summary_df, mode_df)
        )
    return summary_df.select(*by, *aggregates)


def compute_statistics(
    df: DataFrame, aggregates: Mapping[Any, Aggregate]
) -> dict[Any, Any]:
    """Compute global aggregates together and return their values under the given keys."""
    aliased_aggs = {
        f"_statistic_{i}": aggregate for i, aggregate in enumerate(aggregates.values())
    }
    [row] = summarize(df, [], aliased_aggs).collect()
    return dict(zip(aggregates, row, strict=True))


def with_group_statistics(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Add group-level aggregates to every row; rows with a null key get nulls.

    Aggregates first and joins the result back, so no group has to fit in a single task.
    """
    summary_df = summarize(df, by, aggregates)
    if by:
        return join_lookup(df, summary_df, by).select(*df.columns, *aggregates)
    return with_scalar_columns(df, summary_df)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value with its count ``n`` and its ``share`` of the non-null rows."""
    counts = summarize(df, [column], {"n": F.count("*")})
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())


def drill_down(
    df: DataFrame, levels: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute a rollup: the grand total (``depth`` 0) and subtotals for each prefix of ``levels``.

    Level columns are cast to string and contain ``All`` where rolled up. Null keys are dropped at
    their own level but still count towards higher-level totals.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    rollup_df = df.rollup(*levels).agg(depth, *agg_exprs)
    if df.isEmpty():
        # Spark's rollup omits the grand total row when the input is empty.
        rollup_df = union_by_name(
            [rollup_df, df.agg(F.lit(0).alias("depth"), *agg_exprs)]
        )
    labels = [
        F.when(F.col("depth") > i, F.col(level).cast("string"))
        .otherwise(TOTAL_LABEL)
        .alias(level)
        for i, level in enumerate(levels)
    ]
    return filter_not_null(rollup_df.select("depth", *labels, *aggregates), levels)
