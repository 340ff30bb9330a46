"""Detection, removal and imputation of missing values."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloom.functions.columns import quoted
from driftloom.functions.conditions import flag, matching_condition_names
from driftloom.operators.aggregation import Mode, compute_statistics
from driftloom.operators.quantiles import median

# Columns with at least this fraction of missing values are considered too sparse to keep.
MAX_MISSING_SHARE = 0.5

FillStrategy = Literal["mean", "median", "mode"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so that aggregations ignore it."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, {dtype}(NULL)) AS {quoted(name)}"
                if dtype in ("float", "double")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def missing_report(df: DataFrame, max_share: float = MAX_MISSING_SHARE) -> DataFrame:
    """Return one row of missing-value statistics per column, computed in a single scan."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    null_counts = F.map_from_arrays(
        F.lit(df.columns), F.expr(f"array({null_counts_sql})")
    )
    column_stats = df.agg(
        F.count("*").alias("n_rows"), null_counts.alias("_missing")
    ).select("n_rows", F.explode("_missing").alias("column_name", "n_missing"))
    return column_stats.selectExpr(
        "column_name",
        "n_rows",
        "n_missing",
        "try_divide(100 * n_missing, n_rows) AS missing_pct",
        "n_missing > 0 AS any_missing",
        "n_missing = n_rows AS all_missing",
        f"n_missing < {max_share} * n_rows AS keep_column",
    )


def drop_sparse_columns(df: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Drop the columns that :func:`missing_report` flags as having too many missing values."""
    report = missing_report(df) if report is None else report
    sparse_columns = (
        report.filter("any_missing AND NOT keep_column").select("column_name").collect()
    )
    return df.drop(*(row.column_name for row in sparse_columns))


def with_missing_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``missing_columns``, ``n_missing`` and ``all_missing`` based on nulls in ``fields``."""
    annotated = df.withColumn(
        "missing_columns", matching_condition_names({f: F.isnull(f) for f in fields})
    )
    n_missing = F.size("missing_columns")
    return annotated.withColumns(
        {"n_missing": n_missing, "all_missing": n_missing == len(fields)}
    )


def flag_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add 0/1 ``<column>_missing`` indicators, so that a model can identify imputed values."""
    return df.withColumns({f"{name}_missing": flag(F.isnull(name)) for name in columns})


def fit_fill_values(
    df: DataFrame, strategies: Mapping[str, FillStrategy]
) -> dict[str, Any]:
    """Return the imputation value for each column, or None if it has no non-null values."""
    aggregates = {"mean": F.avg, "median": median, "mode": Mode}
    return compute_statistics(
        df, {name: aggregates[strategy](name) for name, strategy in strategies.items()}
    )


def fill_missing(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls. Unlike ``fillna``, this widens an integer column to hold a fractional value."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()}
    )
