"""Traffic reports, date range extracts and samples of the prediction log."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import ratio_of_sums
from driftloom.functions.dates import (
    HOUR,
    MONTH,
    QUARTER,
    WEEK,
    YEAR,
    DateSpan,
    calendar_fields,
    period_from_column,
)
from driftloom.operators.resampling import resample
from driftloom.operators.selection import rows_by_condition, sample_rows
from driftloom.sources.tables import read_distinct, read_table

REPORTING_PERIODS = {"week": WEEK, "month": MONTH, "quarter": QUARTER, "year": YEAR}
EXTRACTS = {
    "january": DateSpan.month(2024, 1),
    "february_week_1": DateSpan(date(2024, 2, 1), date(2024, 2, 7)),
    "march_onwards": DateSpan(first=date(2024, 3, 1)),
}


@job
def period_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors, requests and latency by week, month, quarter and year, from one scan."""
    logs = read_table(spark, data_dir, "prediction_logs")
    daily_totals = logs.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum("errors").alias("errors"),
        F.count("errors").alias("requests"),
        F.sum("latency_ms").alias("latency"),
        F.count("latency_ms").alias("timed"),
    )
    metrics = {
        "total_errors": F.sum("errors"),
        "total_requests": F.sum("requests"),
        "error_rate": ratio_of_sums("errors", "requests"),
        "mean_latency": ratio_of_sums("latency", "timed"),
    }
    return resample(
        daily_totals.withColumn(
            "period_kind", F.explode(F.lit(list(REPORTING_PERIODS)))
        ),
        "day",
        period_from_column("period_kind", REPORTING_PERIODS),
        "period_end",
        metrics,
        by=["period_kind"],
        zero_when_empty=["total_errors", "total_requests"],
    )


@job
def hourly_load_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample call volume by hour and compare weekdays with weekends."""
    logs = read_table(spark, data_dir, "prediction_logs")
    metrics = {"n_calls": F.count("*")}
    hourly_counts = resample(
        logs, "ts", HOUR, "hour_start", metrics, zero_when_empty=metrics
    )
    with_calendar = hourly_counts.withColumns(calendar_fields("hour_start"))
    day_type_window = Window.partitionBy("is_weekend")
    return with_calendar.withColumn(
        "day_type_mean", F.avg("n_calls").over(day_type_window)
    )


@job
def period_slices(
    spark: SparkSession, data_dir: str, periods: Mapping[str, DateSpan] = EXTRACTS
) -> DataFrame:
    """Extract the calls in each named period: a month, a date range or an open-ended range."""
    calls = read_distinct(
        spark, data_dir, "prediction_logs", "ts", "model", "latency_ms"
    )
    period_filters = {name: span.contains("ts") for name, span in periods.items()}
    return rows_by_condition(calls, period_filters, "period_name")


@job
def seeded_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Reproducibly sample exactly ``size`` calls, without replacement, for inspection."""
    logs = read_table(spark, data_dir, "prediction_logs")
    calls = logs.select("prediction_id", "ts", "model", "pred_score")
    sample = sample_rows(calls, "prediction_id", size, seed)
    return sample.withColumn("draw_no", F.col("draw_no").cast("int"))
