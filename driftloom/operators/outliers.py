"""Outlier detection and treatment using interquartile range (IQR) fences."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloom.functions.conditions import holds
from driftloom.functions.numeric import clip, ratio
from driftloom.operators.aggregation import summarize, with_group_statistics
from driftloom.operators.quantiles import Quantile

OUTLIER_COLUMNS = ("lower_fence", "upper_fence", "is_outlier")
# Prevents floating-point error from flagging a value exactly on a fence as an outlier.
FENCE_TOLERANCE = 1e-9


def mark_outliers(
    df: DataFrame, column: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Add fences ``iqr_multiplier`` IQRs beyond the quartiles, and an ``is_outlier`` flag."""
    quartiles = {"_q1": Quantile(column, 0.25), "_q3": Quantile(column, 0.75)}
    value = F.col(column)
    q1 = F.col("_q1")
    q3 = F.col("_q3")
    lower = q1 - iqr_multiplier * (q3 - q1)
    upper = q3 + iqr_multiplier * (q3 - q1)
    is_outlier = holds(F.greatest(lower - value, value - upper) > FENCE_TOLERANCE)
    outlier_cols = dict(zip(OUTLIER_COLUMNS, (lower, upper, is_outlier), strict=True))
    return (
        with_group_statistics(df, by, quartiles)
        .withColumns(outlier_cols)
        .drop(*quartiles)
    )


def treat_outliers(
    flagged_df: DataFrame, column: str, how: Literal["remove", "clip"]
) -> DataFrame:
    """Remove flagged rows or clip their values to the fences. Missing values are preserved."""
    if how == "remove":
        return flagged_df.filter("NOT is_outlier").drop(*OUTLIER_COLUMNS)
    if how == "clip":
        clipped = clip(column, F.col("lower_fence"), F.col("upper_fence"))
        return flagged_df.withColumn(column, clipped).drop(*OUTLIER_COLUMNS)
    raise ValueError(f"outliers can be removed or clipped, not {how!r}")


def outlier_summary(
    flagged_df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null count, outlier count and outlier fraction per group."""
    n_values = F.count(column)
    n_outliers = F.count_if("is_outlier")
    counts = {
        "n_values": n_values,
        "n_outliers": n_outliers,
        "outlier_share": ratio(n_outliers, n_values),
    }
    return summarize(flagged_df, by, counts)
