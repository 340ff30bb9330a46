"""Serving statistics over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import stable_mean
from driftloom.functions.dates import DAY, WEEK
from driftloom.functions.series import (
    difference,
    percent_change,
    rolling_mean,
    rolling_std,
    rows_since,
)
from driftloom.operators.aggregation import summarize
from driftloom.operators.monitoring import DATE, MAX_DAILY_ERRORS, degradation_periods
from driftloom.operators.ordering import Ordering
from driftloom.operators.resampling import resample
from driftloom.operators.selection import filter_not_null
from driftloom.operators.windows import fill_gaps
from driftloom.sources.tables import read_table


@job
def accuracy_drift_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when each model's seven-day accuracy was below its baseline band."""
    reports = filter_not_null(
        read_table(spark, data_dir, "serving_stats"), ["accuracy"]
    )
    dated_reports = reports.withColumn(DATE, F.to_date("ts"))
    daily = summarize(
        dated_reports, ["model", DATE], {"accuracy": stable_mean("accuracy")}
    )
    return degradation_periods(daily, "accuracy", ["model"])


@job
def weekly_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly mean accuracy over each model's lifetime, including weeks with no reports."""
    reports = read_table(spark, data_dir, "serving_stats")
    aggs = {"n_values": F.count("accuracy"), "mean_accuracy": F.avg("accuracy")}
    return resample(reports, "ts", WEEK, "week_end", aggs, ["model"], ["n_values"])


@job
def latency_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing latency per replica by forward fill, backward fill and time interpolation."""
    reports = read_table(spark, data_dir, "serving_stats")
    series = reports.select("report_id", "replica_id", "ts", "latency_ms")
    return fill_gaps(
        series, "latency_ms", "ts", tie_break=["report_id"], by=["replica_id"]
    )


@job
def days_since_high_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each replica and day, count the days since errors last exceeded ``MAX_DAILY_ERRORS``."""
    reports = read_table(spark, data_dir, "serving_stats")
    error_aggs = {"daily_errors": F.sum("error_count")}
    daily = resample(
        reports,
        "ts",
        DAY,
        "report_date",
        error_aggs,
        ["replica_id"],
        zero_when_empty=error_aggs,
    )
    window_spec = Window.partitionBy("replica_id").orderBy("report_date")
    return daily.withColumn(
        "days_since", rows_since(F.col("daily_errors") > MAX_DAILY_ERRORS, window_spec)
    )


@job
def replica_latency_changes(
    spark: SparkSession, data_dir: str, window: int = 4
) -> DataFrame:
    """Compute each replica's latency change per report, rolling mean and standard deviation."""
    reports = read_table(spark, data_dir, "serving_stats")
    series = reports.select("report_id", "replica_id", "ts", "latency_ms")

    def build_window_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "change": difference("latency_ms", window_spec),
            "pct_change": percent_change("latency_ms", window_spec),
            "rolling_mean": rolling_mean("latency_ms", window_spec, window),
            "rolling_std": rolling_std("latency_ms", window_spec, window),
        }

    ordering = Ordering.measure(series, ["ts", "report_id"], ["replica_id"])
    return ordering.sliding(series, build_window_columns, before=max(window - 1, 1))
