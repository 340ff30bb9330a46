"""Column-level and pairwise profiling statistics."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from driftloom.functions.aggregates import sample_skew, sample_std
from driftloom.functions.columns import quoted
from driftloom.functions.conditions import lookup
from driftloom.functions.numeric import clip, ratio
from driftloom.operators.aggregation import Aggregate, summarize
from driftloom.operators.census import PROFILE_SCHEMA, QUARTILES, profile_table
from driftloom.operators.joins import union_by_name
from driftloom.operators.missing import missing_report
from driftloom.operators.quantiles import Quantile
from driftloom.operators.selection import columns_of_type
from driftloom.scratch import checkpoint
from driftloom.sources.outputs import records_to_dataframe

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type`` and ``n_null``, along with the table's ``n_rows``."""
    report = missing_report(df).withColumnRenamed("n_missing", "n_null")
    return report.select("column_name", _data_type(df), "n_rows", "n_null")


def summarize_columns(
    df: DataFrame, columns: Sequence[str], aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Apply aggregates defined on a column named ``value`` to each of the given numeric columns.

    A null row is appended so that every column gets a result row, even for an empty table. Count
    with ``count("value")`` to exclude it.
    """
    value_array = F.array(*(F.col(name).cast("double") for name in columns)).cast(
        "array<double>"
    )
    unpivoted_df = _append_null_row(df).select(
        F.posexplode(value_array).alias("_column", "value")
    )
    name = F.get(F.lit(list(columns)).cast("array<string>"), "_column").alias(
        "column_name"
    )
    return summarize(unpivoted_df, ["_column"], aggregates).select(name, *aggregates)


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, stddev, min, max, exact quartiles and skewness of numeric columns."""
    columns = columns_of_type(df, NumericType) if columns is None else columns
    aggregates = {
        "n": F.count("value"),
        "mean": F.avg("value"),
        "std": sample_std("value"),
        "min": F.min("value"),
        **{name: Quantile("value", fraction) for name, fraction in QUARTILES.items()},
        "max": F.max("value"),
        "skew": sample_skew("value"),
    }
    return summarize_columns(df, columns, aggregates)


def profile(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Profile all columns exactly, with summary stats for ``measures`` (default: all numeric)."""
    measures = columns_of_type(df, NumericType) if measures is None else measures
    return records_to_dataframe(
        df.sparkSession, profile_table(df, measures).columns, PROFILE_SCHEMA
    )


def sketch_percentiles(column: Column | str, fractions: Sequence[float]) -> Column:
    """Return an aggregate for an array of approximate percentiles, using a bounded-size sketch."""
    return F.percentile_approx(column, list(fractions), SKETCH_ACCURACY).cast(
        "array<double>"
    )


def sketch_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute exact null counts and approximate distinct counts and quartiles in a single scan."""

    def build_column_summary(name: str) -> Column:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_REGISTER_BITS
        )
        quartiles = F.lit(None).cast("array<double>")
        if name in measures:
            quartiles = sketch_percentiles(name, QUARTILES.values())
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.hll_sketch_estimate(sketch).alias("estimate"),
            quartiles.alias("quartiles"),
        )

    summary_df = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(build_column_summary, df.columns)).alias("_all"),
    )
    return summary_df.select("n_rows", F.inline("_all")).selectExpr(
        "column_name",
        "n_rows - n AS n_null",
        "n",
        "least(estimate, n) AS approx_unique",
        *(f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, sample ``covariance`` and Pearson ``correlation`` for every ordered pair.

    Each pair uses only the rows where both values are non-null. The correlation is null if either
    column is constant.
    """
    stack_args = [
        expr
        for a, b in combinations_with_replacement(columns, 2)
        for expr in (
            F.lit(a),
            F.lit(b),
            F.col(a).cast("double"),
            F.col(b).cast("double"),
        )
    ]
    stacked = F.stack(F.lit(len(stack_args) // 4), *stack_args).alias(
        "first", "second", "_a", "_b"
    )
    pairs_df = _append_null_row(df).select(stacked)
    pairs_df = pairs_df.selectExpr(
        "*", "nvl2(_b, _a, NULL) AS a", "nvl2(_a, _b, NULL) AS b"
    )
    pearson = ratio(F.covar_samp("a", "b"), sample_std("a") * sample_std("b"))
    stats_df = pairs_df.groupBy("first", "second").agg(
        F.count("a").alias("n"),
        F.covar_samp("a", "b").alias("covariance"),
        clip(pearson, -1, 1).alias("correlation"),
    )
    return stats_df.selectExpr(
        "*", "explode(array_distinct(array(first, second))) AS name"
    ).selectExpr(
        "name AS feature_a",
        "IF(name = first, second, first) AS feature_b",
        "n",
        "covariance",
        "IF(first = second, signum(correlation), correlation) AS correlation",
    )


def training_set_reports(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[int, dict[str, DataFrame]]:
    """Return the row count and summary reports for a training set, computed in a single scan.

    The reports are ``shape``, ``label_shares`` for the 0/1 label, and ``feature_summary``.
    """

    def build_stats_sql(name: str) -> str:
        value = f"double({quoted(name)})"
        std = f"IF(min({value}) = max({value}) AND count({value}) > 1, 0, stddev_samp({value}))"
        min_max = f"min({value}) AS min, max({value}) AS max"
        return f"struct(avg({value}) AS mean, {std} AS std, {min_max})"

    null_count_sql = " + ".join(
        f"count(*) - count({quoted(name)})" for name in features
    )
    numeric_cols = columns_of_type(df.select(*features), NumericType)
    metrics_df = checkpoint(
        df.selectExpr(
            "count(*) AS n_rows",
            f"{len(features)} AS n_features",
            f"{null_count_sql} AS missing_cells",
            f"array(count_if({quoted(label)} = 0), count_if({quoted(label)} = 1)) AS labels",
            f"array({', '.join(map(build_stats_sql, numeric_cols))}) AS spreads",
        )
    )
    labels = metrics_df.select(
        F.posexplode("labels").alias(label, "n"), "labels"
    ).filter("n > 0")
    stats = F.explode(F.map_from_arrays(F.lit(numeric_cols), "spreads")).alias(
        "column_name", "spread"
    )
    return metrics_df.first().n_rows, {
        "shape": metrics_df.select("n_rows", "n_features", "missing_cells"),
        "label_shares": labels.select(
            label, "n", F.expr("n / (labels[0] + labels[1]) AS share")
        ),
        "feature_summary": metrics_df.select(stats).select("column_name", "spread.*"),
    }


def _data_type(df: DataFrame) -> Column:
    return lookup("column_name", dict(df.dtypes)).alias("data_type")


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore, so an empty table still yields a summary."""
    return union_by_name([df, df.sparkSession.range(1, numPartitions=1).drop("id")])
