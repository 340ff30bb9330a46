"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module sorts
groups in memory only after a count confirms they are small, and first repartitions them based on
the row count. Large groups use a histogram search instead, which repeatedly refines only the value
ranges that contain the target ranks. The search shuffles only counts and usually takes two or
three scans.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftloom.functions.columns import quoted
from driftloom.functions.numeric import magnitude_bin
from driftloom.operators.joins import join_null_safe, union_by_name, with_scalar_columns
from driftloom.scratch import checkpoint
from driftloom.session import deal, fits_one_task, get_max_task_rows

INITIAL_BIN_WIDTH = 0.002
MAX_BIN_WIDTH = 0.05
FINE_BINS = 4096


@dataclass(frozen=True)
class Quantile:
    """The value at zero-based rank ``fraction * (n - 1)`` among a column's n sorted values."""

    column: str
    fraction: float

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError(f"a quantile lies from 0 to 1, not at {self.fraction}")

    def rank_sql(self, n: str) -> str:
        """Return SQL for the fractional rank, avoiding floating-point error on integer ranks."""
        rational = Fraction(self.fraction).limit_denominator(10**9)
        return f"(({n} - 1) * {rational.numerator}D / {rational.denominator}D)"


def median(column: str) -> Quantile:
    """Return the 0.5 quantile, which averages the two middle values when the count is even."""
    return Quantile(column, 0.5)


def aggregate_with_quantiles(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Column],
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Return one row per group with both standard aggregates and quantiles."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    if fits_one_task(df):
        return _quantiles_by_sorting(df, by, quantiles, agg_exprs)
    if not by:
        quantiles_df = _quantiles_by_histogram_search(df, by, quantiles, n_groups=1)
        return (
            with_scalar_columns(df.agg(*agg_exprs), quantiles_df)
            if agg_exprs
            else quantiles_df
        )

    groups_df = checkpoint(df.groupBy(*by).agg(F.count("*").alias("_rows"), *agg_exprs))
    size_stats_df = groups_df.agg(F.count("*"), F.sum("_rows"), F.max("_rows"))
    [(n_groups, n_rows, max_group_size)] = size_stats_df.collect()
    if max_group_size <= get_max_task_rows(df.sparkSession):
        quantiles_df = _quantiles_by_sorting(deal(df, by, n_rows), by, quantiles)
    else:
        quantiles_df = _quantiles_by_histogram_search(df, by, quantiles, n_groups)
    return join_null_safe(groups_df.drop("_rows"), quantiles_df, by, "left")


def _quantiles_by_sorting(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, Quantile],
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Compute quantiles by collecting and sorting each group's values. Groups must be small."""
    array_cols = {
        column: f"_sorted_{slot}" for column, slot in _slots(quantiles.values()).items()
    }
    sort_exprs = [
        F.sort_array(F.collect_list(_to_double_or_null(c))).alias(name)
        for c, name in array_cols.items()
    ]

    def extract_quantile(quantile: Quantile) -> Column:
        array_col = array_cols[quantile.column]
        rank = quantile.rank_sql(f"size({array_col})")
        lower, upper = (
            f"get({array_col}, int({func}({rank})))" for func in ("floor", "ceil")
        )
        return _interpolate(lower, upper, rank)

    results = {name: extract_quantile(quantile) for name, quantile in quantiles.items()}
    return (
        df.groupBy(*by)
        .agg(*agg_exprs, *sort_exprs)
        .withColumns(results)
        .drop(*array_cols.values())
    )


def _quantiles_by_histogram_search(
    df: DataFrame, by: Sequence[str], quantiles: Mapping[str, Quantile], n_groups: int
) -> DataFrame:
    """Compute quantiles by refining ranges until each target rank is in a single-valued range.

    A range spans ``_low`` to ``_high`` and contains ``_count`` values. ``_n`` is the total number
    of values for its group and column, and ``_before`` is the number below the range.
    """
    max_task_rows = get_max_task_rows(df.sparkSession)
    slots = _slots(quantiles.values())
    series_keys = [*by, "_slot"]
    # With more groups per task, bins must be wider for map-side aggregation to be effective.
    bin_width = min(INITIAL_BIN_WIDTH * math.sqrt(n_groups), MAX_BIN_WIDTH)
    values_df = (
        df.select(
            *by,
            F.posexplode(F.array(*map(_to_double_or_null, slots))).alias(
                "_slot", "_value"
            ),
        )
        .filter(F.isnotnull("_value"))
        .withColumn("_bin", magnitude_bin("_value", bin_width))
    )
    ranks = sorted({quantile.rank_sql("_n") for quantile in quantiles.values()})
    has_rank = f"exists(array({', '.join(ranks)}), r -> r > _before - 1 AND r < _before + _count)"

    ranges = _histogram(values_df, series_keys, "_bin").withColumnsRenamed(
        {"_below": "_before", "_total": "_n"}
    )
    resolved_dfs = []
    while True:
        ranges = checkpoint(ranges.filter(has_rank))
        resolved_dfs.append(ranges.filter("_low = _high"))
        unresolved_df = ranges.filter("_low < _high")
        n_unresolved = unresolved_df.count()
        if n_unresolved == 0:
            return _quantiles_from_ranges(union_by_name(resolved_dfs), by, quantiles)
        if n_unresolved <= max_task_rows:
            unresolved_df = F.broadcast(unresolved_df)
        fine_bin_sql = f"rint((_value - _low) / (_high - _low) * {FINE_BINS})"
        subrange_sql = f"IF(_count <= {max_task_rows}, _value, {fine_bin_sql})"
        candidates_df = (
            join_null_safe(values_df, unresolved_df, [*series_keys, "_bin"])
            .filter("_value BETWEEN _low AND _high")
            .withColumn("_part", F.expr(subrange_sql))
        )
        subranges = _histogram(
            candidates_df, [*series_keys, "_bin", "_before", "_n"], "_part"
        )
        ranges = subranges.withColumn("_before", F.expr("_before + _below")).select(
            *ranges.columns
        )


def _histogram(
    values_df: DataFrame, group_cols: Sequence[str], bin_col: str
) -> DataFrame:
    """Count values per bin, adding the count in lower bins (``_below``) and group ``_total``."""
    bins_df = values_df.groupBy(*group_cols, bin_col).agg(
        F.count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    running_window = Window.partitionBy(*group_cols).orderBy(bin_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins_df.withColumns(
        {
            "_below": F.sum("_count").over(running_window) - F.col("_count"),
            "_total": F.sum("_count").over(full_window),
        }
    )


def _quantiles_from_ranges(
    ranges: DataFrame, by: Sequence[str], quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Interpolate the quantiles from single-valued ranges, at most two per group and quantile."""
    slots = _slots(quantiles.values())
    targets_sql = ", ".join(
        f"struct({slots[quantile.column]} AS _of_slot, {quantile.rank_sql('_n')} AS _rank)"
        for quantile in quantiles.values()
    )
    bounds_df = (
        ranges.selectExpr(
            "*", f"posexplode(array({targets_sql})) AS (_quantile, _asked)"
        )
        .select("*", "_asked.*")
        .filter("_of_slot = _slot AND _rank > _before - 1 AND _rank < _before + _count")
    )
    value = _interpolate("min(_low)", "max(_low)", "max(_rank)").alias("_value")
    pivot_exprs = [
        F.expr(f"max(IF(_quantile = {index}, _value, NULL))").alias(name)
        for index, name in enumerate(quantiles)
    ]
    return bounds_df.groupBy(*by, "_quantile").agg(value).groupBy(*by).agg(*pivot_exprs)


def _slots(quantiles: Collection[Quantile]) -> dict[str, int]:
    columns = dict.fromkeys(quantile.column for quantile in quantiles)
    return {column: slot for slot, column in enumerate(columns)}


def _interpolate(lower: str, upper: str, rank: str) -> Column:
    interpolated = f"{lower} + ({upper} - {lower}) * ({rank} % 1)"
    return F.expr(f"IF({lower} = {upper}, {lower}, {interpolated})")


def _to_double_or_null(column: str) -> Column:
    return F.expr(f"nanvl(double({quoted(column)}), NULL)")
