"""Time series resampling to regular periods without gaps."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftloom.functions.dates import Period
from driftloom.operators.aggregation import Aggregate, summarize
from driftloom.scratch import checkpoint


def resample(
    df: DataFrame,
    time_col: str,
    period: Period,
    label_col: str,
    aggregates: Mapping[str, Aggregate],
    by: Sequence[str] = (),
    zero_when_empty: Collection[str] = (),
) -> DataFrame:
    """Aggregate by period, with a row for every period from a group's first to its last.

    Args:
        label_col: Name of the output column for the period's date or timestamp.
        zero_when_empty: Aggregates, usually counts and sums, that default to 0 for periods with no
            values. All others default to null.
    """
    periods_df = summarize(
        df.withColumn("_period", period.number(time_col)), [*by, "_period"], aggregates
    )
    dense_df = (
        _fill_missing_periods_by_group(periods_df, by, list(aggregates))
        if by
        else _fill_missing_periods(periods_df)
    )
    value_cols = [
        F.coalesce(name, F.lit(0)).alias(name) if name in zero_when_empty else name
        for name in aggregates
    ]
    return dense_df.select(
        *by, period.label(F.col("_period")).alias(label_col), *value_cols
    )


def _fill_missing_periods(df: DataFrame) -> DataFrame:
    """Fill the gaps in a single series by joining it to its full range of periods."""
    df = checkpoint(df)
    calendar_df = df.agg(F.sequence(F.min("_period"), F.max("_period")).alias("_span"))
    return calendar_df.select(F.explode("_span").alias("_period")).join(
        df, "_period", "left"
    )


def _fill_missing_periods_by_group(
    df: DataFrame, by: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Fill gaps by exploding each period into itself and the missing periods that follow it.

    The input is already aggregated, so even a skewed group has one row per period. This avoids a
    join and keeps the rows partitioned by group for the window functions that usually follow.
    """
    current_period = F.col("_period")
    next_period = F.lead(current_period).over(
        Window.partitionBy(*by).orderBy(current_period)
    )
    spans_df = df.withColumn("_last", F.coalesce(next_period - 1, current_period))
    dense_df = spans_df.withColumn(
        "_each", F.explode(F.sequence(current_period, F.col("_last")))
    )
    is_observed = F.col("_each") == current_period
    return dense_df.select(
        *by,
        F.col("_each").alias("_period"),
        *(F.when(is_observed, F.col(name)).alias(name) for name in value_cols),
    )
