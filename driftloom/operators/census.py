"""Exact column profiling based on value counts that are computed once.

Null counts, distinct counts, moments, quartiles and baseline deciles all derive from those counts.
The counts are first aggregated into narrow log-scale bands, so only the few bands that contain a
target rank need sorting. The number of counting tasks grows with the table to bound the values
held per task. For Parquet sources, several tasks read the same split, each scanning a subset of
its columns, and only the counts are shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from driftloom.functions.columns import quoted
from driftloom.functions.conditions import any_of, holds
from driftloom.operators.joins import union_by_name
from driftloom.operators.ordering import Ordering, Running
from driftloom.scratch import materialize
from driftloom.session import bind_to_session, split_into_partitions
from driftloom.sources.outputs import run_concurrently, records_to_dataframe

# Doubles span 2,100 powers of two per sign, so bands per column are bounded at any table size.
BANDS_PER_DOUBLING = 32
# Approximate number of counted values that use as much memory as one row in a window.
CELLS_PER_ROW = 6
# Fraction of the cell budget for a task scanning few columns, as its values may all be distinct.
SCANNED_SHARE = 0.4
# Scanning a table more times than this costs more I/O than repartitioning it.
MAX_READS = 5
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}
DECILES = [tenths / 10 for tenths in range(11)]
PROFILE_SCHEMA = (
    "column_name string, data_type string, n_null bigint, null_pct double, n_unique bigint, "
    "unique_pct double, mean double, std double, min double, p25 double, median double, "
    "p75 double, max double, skew double"
)

# These types cast to double losslessly, so their counts need no second aggregation.
_DOUBLE_SAFE_TYPES = {"tinyint", "smallint", "int", "float", "double"}
_METRIC_EXPRESSIONS = {
    "n": "IF(is_null, 0, rows)",
    "early_n": "IF(is_null, 0, early)",
    "n_null": "IF(is_null, rows, 0)",
    "n_unique": "IF(is_null, 0L, 1L)",
}
_MAGNITUDE_SQL = "least(coalesce(log2(abs(value)), -1075), 1025) + 1075"
_BAND_SQL = f"IF(value < 0, -1, 1) * floor({BANDS_PER_DOUBLING} * ({_MAGNITUDE_SQL}))"
_SEARCH_SCHEMA = (
    "column int, band bigint, tally string, below bigint, places array<bigint>"
)
# Quantiles to compute over all rows ("n") and over the baseline rows ("early_n").
_QUANTILES_BY_COUNT_COLUMN = {"n": [0, *QUARTILES.values(), 1], "early_n": DECILES}


@dataclass(frozen=True)
class OrderStatistics:
    """The values adjacent to the requested quantiles of a column with ``n`` values.

    ``marks`` pairs each of them with the number of smaller values.
    """

    n: int = 0
    marks: Sequence[tuple[float, int]] = ()

    def rank(self, fraction: float) -> float:
        """Return a quantile's zero-based, possibly fractional rank in the sorted values."""
        exact = Fraction(fraction).limit_denominator(10**9)
        return (self.n - 1) * exact.numerator / exact.denominator

    def quantile(self, fraction: float) -> float | None:
        """Return one of the requested quantiles, using linear interpolation."""
        if not self.n:
            return None
        rank = self.rank(fraction)
        lower, upper = (
            max(value for value, n_below in self.marks if n_below <= position)
            for position in (math.floor(rank), math.ceil(rank))
        )
        return lower if lower == upper else lower + (upper - lower) * (rank % 1)

    def count_below(self, quantile: float) -> int:
        """Return the number of values less than a result of :meth:`quantile`."""
        return min(
            (n_below for value, n_below in self.marks if value >= quantile),
            default=self.n,
        )


@dataclass(frozen=True)
class ColumnProfile:
    """Statistics for one column; fields from ``mean`` on are set only for non-empty measures."""

    column_name: str
    data_type: str
    n_null: int = 0
    null_pct: float | None = None
    n_unique: int = 0
    unique_pct: float | None = None
    mean: float | None = None
    std: float | None = None
    min: float | None = None
    p25: float | None = None
    median: float | None = None
    p75: float | None = None
    max: float | None = None
    skew: float | None = None


@dataclass(frozen=True)
class TableProfile:
    """Profiles of all columns, plus each measure's ``DECILES`` over the baseline rows."""

    columns: Sequence[ColumnProfile]
    baseline: dict[str, OrderStatistics]


@dataclass(frozen=True)
class _BandSearch:
    """A band, the number of values ``below`` it, and the target ranks within it (``places``)."""

    column: int
    band: int
    tally: str
    below: int
    places: Sequence[int]
    n_unique: int


def profile_table(
    df: DataFrame, measures: Sequence[str], baseline: Column | None = None
) -> TableProfile:
    """Profile a table; ``baseline`` is an optional predicate that selects the baseline rows."""
    is_baseline = F.lit(False) if baseline is None else baseline
    n_columns = len(df.columns)
    column_budget = n_columns * SCANNED_SHARE
    partitioned_df, load = split_into_partitions(
        df, df.count() * n_columns / CELLS_PER_ROW, max_load=column_budget * MAX_READS
    )
    columns_per_scan = column_budget / load if load else n_columns
    banded_df = _value_counts(
        partitioned_df, measures, is_baseline, columns_per_scan
    ).withColumn("band", F.expr(_BAND_SQL))
    counts = bind_to_session(df.sparkSession, materialize(banded_df))
    band_totals = counts.groupBy("column", "band").agg(
        *(
            F.sum(name).alias(name)
            for name in (*_QUANTILES_BY_COUNT_COLUMN, "n_null", "n_unique")
        ),
        F.expr("coalesce(sum(n * value), 0)").alias("mass"),
    )
    bands_by_column: list[list[Row]] = [[] for _ in df.columns]
    for band in sorted(band_totals.collect()):
        bands_by_column[band.column].append(band)

    measure_bands = {
        index: bands_by_column[index] for index in map(df.columns.index, measures)
    }
    means = [
        _total(bands, "mass") / max(_total(bands, "n"), 1) for bands in bands_by_column
    ]
    order_stats, moments = run_concurrently(
        df.sparkSession,
        [
            lambda: _find_order_statistics(counts, measure_bands),
            lambda: _compute_moments(counts, means),
        ],
    )
    return TableProfile(
        [
            _build_column_profile(
                *field,
                bands_by_column[index],
                order_stats.get((index, "n"), OrderStatistics()),
                moments.get(index),
            )
            for index, field in enumerate(df.dtypes)
        ],
        {df.columns[index]: order_stats[index, "early_n"] for index in measure_bands},
    )


def _value_counts(
    df: DataFrame, measures: Sequence[str], is_baseline: Column, columns_per_scan: float
) -> DataFrame:
    """Return one row per distinct value of each measure, and one summary row per other column."""
    is_measure = F.col("column").isin([df.columns.index(name) for name in measures])

    def count_values(columns: Sequence[str]) -> DataFrame:
        slots = _slots(df, columns)
        measure_slots = _slots(df, [name for name in columns if name in measures])
        value = F.coalesce(
            *(F.col(slot).cast("double") for slot in measure_slots),
            F.expr("double(NULL)"),
        )
        unpivoted_df = union_by_name(
            _cells(scan_df, scan_columns, is_baseline)
            for scan_df, scan_columns in _split_into_scans(
                df, columns, columns_per_scan
            )
        )
        return (
            unpivoted_df.groupBy("column", *slots)
            .agg(F.count("*").alias("rows"), F.count_if("is_early").alias("early"))
            .withColumn("is_null", ~any_of(map(F.isnotnull, slots)))
            .select(
                "column",
                F.when(is_measure, value).alias("value"),
                *(F.expr(sql).alias(name) for name, sql in _METRIC_EXPRESSIONS.items()),
            )
        )

    double_safe_columns = [
        name
        for name, dtype in df.dtypes
        if name in measures and dtype in _DOUBLE_SAFE_TYPES
    ]
    count_dfs = [count_values(double_safe_columns)] if double_safe_columns else []
    if other_columns := [
        name for name in df.columns if name not in double_safe_columns
    ]:
        totals = (F.sum(name).alias(name) for name in _METRIC_EXPRESSIONS)
        count_dfs.append(
            count_values(other_columns).groupBy("column", "value").agg(*totals)
        )
    return union_by_name(count_dfs)


def _split_into_scans(
    df: DataFrame, columns: Sequence[str], columns_per_scan: float
) -> Iterator[tuple[DataFrame, Sequence[str]]]:
    """Yield a DataFrame and at most ``columns_per_scan`` column names for each scan.

    If ``columns_per_scan`` is below 1, each column is hash-partitioned across several scans.
    """
    n_groups = math.ceil(len(columns) / max(int(columns_per_scan), 1))
    n_buckets = math.ceil(1 / columns_per_scan)
    if n_buckets == 1:
        yield from ((df, columns[offset::n_groups]) for offset in range(n_groups))
        return
    dtypes = dict(df.dtypes)
    for name, bucket in product(columns, range(n_buckets)):
        # Spark cannot hash map types.
        value = F.expr(
            f"string({quoted(name)})" if "map<" in dtypes[name] else quoted(name)
        )
        yield df.filter(F.pmod(F.xxhash64(value), n_buckets) == bucket), [name]


def _slots(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[int, str]]:
    """Map each slot (unpivoted value column) to its source columns, keyed by column index.

    Columns of the same type share a slot, so each shuffled row holds a single value. Multiple
    ``count_distinct`` calls in one aggregation would instead make it as wide as the table.
    """
    dtypes = [dtype for _, dtype in df.dtypes]
    slots = {}
    for index, (name, dtype) in enumerate(df.dtypes):
        if name in columns:
            slots.setdefault(f"slot_{dtypes.index(dtype)}", {})[index] = name
    return slots


def _cells(df: DataFrame, columns: Sequence[str], is_baseline: Column) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with each value in the slot for its type."""

    def build_slot_value(names_by_index: Mapping[int, str]) -> Column:
        cases = (
            f"WHEN {index} THEN {quoted(name)}"
            for index, name in names_by_index.items()
        )
        return F.expr(f"CASE _column {' '.join(cases)} END")

    return df.withColumn(
        "_column", F.explode(F.lit([*map(df.columns.index, columns)]))
    ).select(
        F.col("_column").alias("column"),
        holds(is_baseline).alias("is_early"),
        *(
            build_slot_value(names_by_index).alias(slot)
            for slot, names_by_index in _slots(df, columns).items()
        ),
    )


def _total(bands: Iterable[Row], metric: str) -> float:
    return sum(band[metric] for band in bands)


def _plan_band_searches(
    bands: Sequence[Row], count_column: str
) -> Iterator[_BandSearch]:
    """Yield a search for each of a column's sorted bands that contains a target rank."""
    quantile_ranks = map(
        OrderStatistics(_total(bands, count_column)).rank,
        _QUANTILES_BY_COUNT_COLUMN[count_column],
    )
    target_ranks = {
        round_fn(rank)
        for rank in quantile_ranks
        for round_fn in (math.floor, math.ceil)
    }
    start = 0
    for band in bands:
        end = start + band[count_column]
        if offsets := [rank - start for rank in target_ranks if start <= rank < end]:
            yield _BandSearch(
                band.column, band.band, count_column, start, offsets, band.n_unique
            )
        start = end


def _find_order_statistics(
    counts: DataFrame, bands_by_column: Mapping[int, Sequence[Row]]
) -> dict[tuple[int, str], OrderStatistics]:
    """Return order statistics keyed by column index and count column.

    Each quantile requires at most two bands and two values.
    """
    ranked_values = {
        (column, count_column): []
        for column in bands_by_column
        for count_column in _QUANTILES_BY_COUNT_COLUMN
    }
    searches = [
        search
        for column, count_column in ranked_values
        for search in _plan_band_searches(bands_by_column[column], count_column)
    ]
    searches_df = F.broadcast(
        records_to_dataframe(counts.sparkSession, searches, _SEARCH_SCHEMA)
    )
    candidates_df = (
        counts.join(searches_df, ["column", "band"])
        .withColumn("n", F.expr("IF(tally = 'n', n, early_n)"))
        .filter("n > 0")
    )
    n_values = sum(search.n_unique for search in searches)
    ordering = Ordering.measure(
        candidates_df, ["value"], ["column", "tally", "band"], n_values
    )
    matched_df = (
        ordering.running(candidates_df, {"upto": Running("sum", "n")})
        .filter("exists(places, place -> upto - n <= place AND place < upto)")
        .selectExpr("column", "tally", "value", "below + upto - n")
    )
    for column, count_column, value, n_below in matched_df.collect():
        ranked_values[column, count_column].append((value, n_below))
    return {
        (column, count_column): OrderStatistics(
            _total(bands_by_column[column], count_column), tuple(sorted(pairs))
        )
        for (column, count_column), pairs in ranked_values.items()
    }


def _compute_moments(counts: DataFrame, means: list[float]) -> dict[int, Row]:
    """Sum the squared and cubed deviations from the mean for each column."""
    grouped = counts.withColumn("mean", F.get(F.lit(means), "column")).groupBy(
        "column", "mean"
    )
    sums = grouped.agg(
        F.expr("sum(n * pow(value - mean, 2))").alias("squares"),
        F.expr("sum(n * pow(value - mean, 3))").alias("cubes"),
    )
    return {row.column: row for row in sums.collect()}


def _build_column_profile(
    name: str,
    dtype: str,
    bands: Sequence[Row],
    order_stats: OrderStatistics,
    moments: Row | None,
) -> ColumnProfile:
    if not bands:
        return ColumnProfile(name, dtype)
    n, n_null, n_unique = (
        _total(bands, metric) for metric in ("n", "n_null", "n_unique")
    )
    null_pct = 100 * n_null / (n + n_null)
    unique_pct = 100 * n_unique / (n + n_null)
    base_fields = name, dtype, n_null, null_pct, n_unique, unique_pct
    if not order_stats.marks:
        return ColumnProfile(*base_fields)
    min_value, *quartiles, max_value = map(
        order_stats.quantile, _QUANTILES_BY_COUNT_COLUMN["n"]
    )
    std = skew = None
    if n > 1:
        std = 0.0 if min_value == max_value else math.sqrt(moments.squares / (n - 1))
    if n > 2:
        skew = std and n / ((n - 1) * (n - 2)) * moments.cubes / std / std / std
    return ColumnProfile(
        *base_fields, moments.mean, std, min_value, *quartiles, max_value, skew
    )
