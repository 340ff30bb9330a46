"""Prediction latency: distribution, outliers and trends over time."""

from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import population_std, share, stable_mean
from driftloom.functions.dates import DAY
from driftloom.functions.numeric import clip
from driftloom.functions.series import (
    difference,
    expanding_mean,
    percent_change,
    rolling_mean,
    rolling_std,
    shift,
)
from driftloom.operators.aggregation import summarize
from driftloom.operators.monitoring import DATE, LATENCY_PERCENTILES, LATENCY_SLA_MS
from driftloom.operators.outliers import mark_outliers, outlier_summary, treat_outliers
from driftloom.operators.profiling import sketch_percentiles
from driftloom.operators.quantiles import Quantile
from driftloom.operators.resampling import resample
from driftloom.operators.selection import mark_highest, top_per_group, filter_not_null
from driftloom.operators.windows import trailing_extreme
from driftloom.scratch import checkpoint, materialize
from driftloom.sources.outputs import output_folder, write_outputs
from driftloom.sources.tables import read_table

LATENCY = "latency_ms"


def _read_calls_with_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_not_null(read_table(spark, data_dir, "prediction_logs"), [LATENCY])


def _daily_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's daily mean latency, with one row per day including empty days."""
    logs = read_table(spark, data_dir, "prediction_logs")
    return resample(logs, "ts", DAY, DATE, {"latency": stable_mean(LATENCY)}, ["model"])


@job
def latency_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact overall latency statistics: moments, range, percentiles and SLA breach rate."""
    metrics = {
        "n": F.count("*"),
        "mean": F.avg(LATENCY),
        "variance": F.var_pop(LATENCY),
        "std": population_std(LATENCY),
        "min": F.min(LATENCY),
        "max": F.max(LATENCY),
        "value_range": F.max(LATENCY) - F.min(LATENCY),
        **{
            f"p{percent}": Quantile(LATENCY, percent / 100)
            for percent in (25, 50, 75, 95, 99)
        },
        "share_slow": share(F.col(LATENCY) > LATENCY_SLA_MS),
    }
    return summarize(_read_calls_with_latency(spark, data_dir), [], metrics)


@job
def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's median and tail latency in one scan, within 0.1% rank error."""
    estimates = sketch_percentiles(LATENCY, LATENCY_PERCENTILES.values())
    metrics = {name: estimates[i] for i, name in enumerate(LATENCY_PERCENTILES)}
    return summarize(
        _read_calls_with_latency(spark, data_dir),
        ["model"],
        {"n": F.count("*"), **metrics},
    )


@job
def latency_outliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    treatment: Literal["remove", "clip"] = "remove",
) -> DataFrame:
    """List the calls outside their model's outlier fences, with their clipped latency.

    Also writes the outlier count and rate, and the log with the outliers removed or clipped.
    """
    calls = materialize(read_table(spark, data_dir, "prediction_logs").distinct())
    flagged = mark_outliers(calls, LATENCY, ["model"])
    fences = F.col("lower_fence"), F.col("upper_fence")
    tables = {
        "latency_outliers": flagged.filter("is_outlier").select(
            "prediction_id",
            "model",
            LATENCY,
            *fences,
            clip(LATENCY, *fences).alias("clipped_latency"),
        ),
        "outlier_summary": outlier_summary(flagged, LATENCY),
        "treated_log": treat_outliers(flagged, LATENCY, treatment),
    }
    return write_outputs(output_folder(spark, out_dir), tables)["latency_outliers"]


@job
def slowest_predictions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """List the ``k`` slowest calls per model and day, and flag the ``k`` slowest overall."""
    calls = _read_calls_with_latency(spark, data_dir).select(
        "model", F.to_date("ts").alias(DATE), "prediction_id", LATENCY
    )
    slowest_first = [F.desc(LATENCY), F.asc("prediction_id")]
    daily_top_k = checkpoint(top_per_group(calls, ["model", DATE], slowest_first, k))
    # The global top k is always a subset of the top k per model and day.
    top_ids = (
        daily_top_k.orderBy(*slowest_first)
        .limit(k)
        .agg(F.collect_list("prediction_id"))
    )
    overall_top = F.array_contains(top_ids.scalar(), F.col("prediction_id")).alias(
        "overall_top"
    )
    return daily_top_k.select(
        "model", DATE, "place", "prediction_id", LATENCY, overall_top
    )


@job
def rolling_day_max_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each call, compute its model's maximum latency over the trailing 24-hour window."""
    logs = read_table(spark, data_dir, "prediction_logs")
    calls = logs.select("prediction_id", "model", "ts", LATENCY)
    lookback = timedelta(hours=24)
    with_max = trailing_extreme(
        calls, "max", LATENCY, "ts", lookback, "max_latency_24h", ["model"]
    )
    return with_max.drop(LATENCY)


@job
def daily_latency_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample latency by day, including empty days, and flag the day with the highest p95."""
    logs = read_table(spark, data_dir, "prediction_logs")
    metrics = {
        "n_values": F.count(LATENCY),
        "mean_latency": F.avg(LATENCY),
        "max_latency": F.max(LATENCY),
        "p95_latency": Quantile(LATENCY, 0.95),
    }
    daily_stats = resample(logs, "ts", DAY, DATE, metrics, zero_when_empty=["n_values"])
    return mark_highest(daily_stats, "p95_latency", [DATE], "is_worst_day")


@job
def daily_latency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rolling, expanding, lag and change features from each model's daily latency."""
    window = Window.partitionBy("model").orderBy(DATE)
    return _daily_latency(spark, data_dir).withColumns(
        {
            "ma_7d": rolling_mean("latency", window, 7, min_values=1),
            "ma_30d": rolling_mean("latency", window, 30, min_values=1),
            "std_7d": rolling_std("latency", window, 7, min_values=2),
            "expanding_mean": expanding_mean("latency", window),
            "lag_1d": shift("latency", window),
            "lag_7d": shift("latency", window, 7),
            "delta_1d": difference("latency", window),
            "pct_change": percent_change("latency", window),
        }
    )


@job
def latency_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List days when a model's latency was over two standard deviations above its 7-day mean."""
    window = Window.partitionBy("model").orderBy(DATE)
    rolling_stats = {
        "rolling_mean": rolling_mean("latency", window, 7, min_values=3),
        "rolling_std": rolling_std("latency", window, 7, min_values=3),
    }
    daily_stats = _daily_latency(spark, data_dir).withColumns(rolling_stats)
    return daily_stats.filter("latency > rolling_mean + 2 * rolling_std")
