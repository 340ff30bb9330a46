"""Pivot tables, cross-tabulations and unpivoting to long format."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.operators.aggregation import TOTAL_LABEL, drill_down, summarize
from driftloom.operators.joins import (
    join_many_to_many,
    cross_join_members,
    union_by_name,
)
from driftloom.operators.selection import filter_not_null
from driftloom.scratch import checkpoint, materialize
from driftloom.session import SHUFFLE_PARTITIONS, estimate_partition_count

LEVEL_COLUMN_SCHEMA = "name string, measure string, position int, level string"
# A key is hot if it accounts for more than this fraction of a task's rows.
HOT_KEY_SHARE = 0.1
# Hot keys are broadcast, so cap their number regardless of input size.
MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class LevelColumn:
    """Metadata mapping a pivoted column to its measure and level."""

    name: str
    measure: str
    position: int
    level: str


def pivot_table(
    df: DataFrame,
    index: str,
    column: str,
    levels: Sequence[Any],
    values: Sequence[str],
    agg_func: Callable[[Column], Column] = F.avg,
    margins: bool = False,
) -> DataFrame:
    """Return one row per ``index`` with a column ``<value>_<level>`` for each value and level.

    ``margins`` adds ``<value>_all`` columns, which include unlisted levels, and an ``All`` row
    flagged by ``is_total``. Margins are computed from the input rows, not the aggregated cells.
    """
    aggregates = {}
    for value in values:
        for level in levels:
            aggregates[f"{value}_{level}"] = agg_func(
                F.when(F.col(column) == level, F.col(value))
            )
        if margins:
            aggregates[f"{value}_all"] = agg_func(F.col(value))
    valid_df = filter_not_null(df, [index, column])
    if not margins:
        return summarize(valid_df, [index], aggregates)
    is_total = (F.col("depth") == 0).alias("is_total")
    return drill_down(valid_df, [index], aggregates).select(
        index, is_total, *aggregates
    )


def unstack(
    df: DataFrame,
    index: str,
    column: str,
    measures: Mapping[str, Column],
    zero_when_empty: Collection[str] = (),
    total_row: bool = False,
) -> tuple[DataFrame, list[LevelColumn]]:
    """Return a wide table with a column per measure and observed level, plus column metadata.

    The result has one row per ``index``; rows with a null index or level are dropped. Columns are
    named ``<measure>_<level>``, with level characters outside a-z and 0-9 hex-escaped to avoid
    collisions. ``<measure>_all`` and the ``total_row`` are computed from the input rows, not the
    aggregated cells. Aggregation runs in long format, so its cost is independent of the number of
    levels. The input is scanned more than once; materialize it if it is expensive to compute.
    """
    cell = F.struct(*(measure.alias(name) for name, measure in measures.items())).alias(
        "_cell"
    )

    def aggregate_cells(subset: DataFrame) -> DataFrame:
        # Null marks a margin. Grouping sets would make Spark lose the existing partitioning.
        index_key = (
            F.explode(F.array(index, F.lit(None))) if total_row else F.col(index)
        )
        level = F.explode(F.array(column, F.lit(None)))
        is_level = F.isnotnull("_level")
        long_df = subset.withColumn("_index", index_key).withColumn("_level", level)
        cells = long_df.groupBy("_index", "_level").agg(cell)
        return cells.groupBy(F.col("_index").alias(index)).agg(
            F.collect_list(F.when(is_level, F.struct("_level", "_cell"))).alias(
                "_cells"
            ),
            F.first(F.when(~is_level, F.col("_cell")), ignorenulls=True).alias("_all"),
        )

    valid_df = filter_not_null(df, [index, column])
    subsets = [valid_df] if total_row else _split_by_index_skew(valid_df, index, column)
    aggregated = materialize(union_by_name(map(aggregate_cells, subsets)))
    distinct_levels = aggregated.select(
        F.explode("_cells._level").alias("level")
    ).distinct()
    levels = (
        distinct_levels.orderBy("level").select(F.col("level").cast("string")).collect()
    )
    level_columns = [
        LevelColumn(
            f"{measure}_{_column_suffix(level_name)}", measure, position, level_name
        )
        for measure in measures
        for position, (level_name,) in enumerate(levels)
    ]
    level_names = F.col("_cells._level").cast("array<string>")
    mapped = aggregated.withColumn(
        "_row", F.map_from_arrays(level_names, "_cells._cell")
    )

    def build_pivot_column(spec: LevelColumn) -> Column:
        value = F.col("_row")[F.lit(spec.level)][spec.measure]
        return (
            F.zeroifnull(value) if spec.measure in zero_when_empty else value
        ).alias(spec.name)

    label = F.coalesce(F.col(index).cast("string"), F.lit(TOTAL_LABEL)).alias(index)
    keys = [label, F.isnull(index).alias("is_total")] if total_row else [index]
    margins = (F.col("_all")[name].alias(f"{name}_all") for name in measures)
    return (
        mapped.select(*keys, *map(build_pivot_column, level_columns), *margins),
        level_columns,
    )


def _split_by_index_skew(df: DataFrame, index: str, column: str) -> list[DataFrame]:
    """Split the input into DataFrames with disjoint ``index`` values to minimize shuffling.

    Without repartitioning, rows are shuffled twice (by cell, then by index), which is cheaper only
    if map-side aggregation greatly reduces them. Otherwise, one repartition by index serves both
    aggregations. Hot keys are never repartitioned: they would overload a task, and they benefit
    from map-side aggregation.
    """
    spark = df.sparkSession
    n_rows, n_cells = df.agg(
        F.count("*"), F.approx_count_distinct(F.struct(index, column))
    ).first()
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if 2 * n_cells <= n_rows / shuffle_partitions:
        return [df]
    # Each row counts twice: once for its level and once for the margin.
    n_partitions = estimate_partition_count(spark, 2 * n_rows) or shuffle_partitions
    support = max(HOT_KEY_SHARE / n_partitions, 1 / MAX_HOT_KEYS)
    frequent_items = df.freqItems([index], support).toDF("keys")
    hot_keys = F.broadcast(
        materialize(frequent_items.select(F.explode("keys").alias(index)))
    )
    non_skewed_df = df.join(hot_keys, index, "left_anti").repartition(
        n_partitions, index
    )
    return [non_skewed_df, df.join(hot_keys, index, "left_semi")]


def _column_suffix(level: str) -> str:
    return re.sub(r"[^a-z0-9]|^a(?=ll\Z)", lambda match: f"_{ord(match[0]):x}_", level)


def crosstab(df: DataFrame, row: str, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count every combination of ``row`` and ``column`` values, including unobserved ones.

    The result is in long format, with the count ``n`` and its ``row_total``. With ``by``, each
    group is cross-tabulated separately over the values that occur in it.
    """
    counts = checkpoint(summarize(df, [*by, row, column], {"n": F.count("*")}))
    row_totals = counts.groupBy(*by, row).agg(F.sum("n").alias("row_total"))
    levels = counts.select(*by, column).distinct()
    grid = (
        join_many_to_many(row_totals, levels, by)
        if by
        else cross_join_members(row_totals, levels)
    )
    cells = grid.join(counts, [*by, row, column], "left")
    return cells.select(
        *by, row, column, F.coalesce("n", F.lit(0)).alias("n"), "row_total"
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` and ``value`` rows, dropping null values."""
    long_df = df.unpivot(list(id_cols), list(features), "feature", "value")
    return long_df.filter(F.isnotnull("value")).withColumn(
        "value", F.col("value").cast("double")
    )
