"""Streaming jobs that monitor prediction quality, latency and score drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import ratio_of_sums, total
from driftloom.operators.aggregation import summarize
from driftloom.operators.drift import (
    BIN_PROFILE_SCHEMA,
    BinProfile,
    fit_bin_profiles,
    population_stability,
)
from driftloom.operators.monitoring import DATE, prediction_counters
from driftloom.operators.profiling import sketch_percentiles
from driftloom.plans.monitoring.drift import BASELINE_END, in_baseline
from driftloom.sources.outputs import output_folder, records_to_dataframe
from driftloom.sources.stores import KeyedTable, StoredTable
from driftloom.sources.tables import read_table, stream_table
from driftloom.streaming.runner import (
    run_foreach_batch,
    publish_snapshots,
    create_small_state_session,
)

WINDOW_DAYS = 7


def _stream_logs_with_date(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    logs_df = stream_table(
        create_small_state_session(spark), data_dir, "prediction_logs", files_per_batch
    )
    return logs_df.withColumn(DATE, F.to_date("ts"))


@job
def stream_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert daily quality and latency metrics per model, including late-arriving rows.

    Each micro-batch updates only the affected days. The latency percentile is approximated
    with a sketch to keep per-day state small; all other metrics are exact.
    """
    counters = prediction_counters()
    metric_names = (
        "n_predictions",
        "accuracy",
        "f1",
        "positive_rate",
        "mean_pred_score",
    )
    metrics = {name: counters[name] for name in metric_names}
    metrics["p95_latency"] = sketch_percentiles("latency_ms", [0.95])[0]
    daily_df = summarize(
        _stream_logs_with_date(spark, data_dir, files_per_batch),
        ["model", DATE],
        metrics,
    )

    path = f"{output_folder(spark, out_dir)}/live_daily_metrics"
    # The daily row count increases monotonically, so it serves as the version column.
    table = KeyedTable(
        spark, path, daily_df.schema, key=["model", DATE], version=["n_predictions"]
    )
    run_foreach_batch(
        daily_df,
        f"{path}/_progress",
        lambda batch_df, _: table.merge(batch_df),
        "update",
    )
    return table.read()


@job
def stream_sliding_latency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute prediction volume, errors and latency per model over seven-day sliding windows.

    Streaming state holds daily aggregates, which are rolled up into windows when a snapshot is
    published. Each prediction is therefore aggregated once rather than once per window.
    """
    aggregations = {
        "calls": F.count("*"),
        "errors": F.sum("errors"),
        "timed": F.count("latency_ms"),
        "latency": F.sum("latency_ms"),
        "peak": F.max("latency_ms"),
    }
    daily_df = summarize(
        _stream_logs_with_date(spark, data_dir, files_per_batch),
        ["model", DATE],
        aggregations,
    )
    path = f"{output_folder(spark, out_dir)}/sliding_latency"
    return publish_snapshots(spark, daily_df, path, _aggregate_sliding_windows)


def _aggregate_sliding_windows(daily: DataFrame) -> DataFrame:
    window_starts = F.sequence(F.date_sub(DATE, WINDOW_DAYS - 1), DATE)
    window_end = F.date_add("window_start", WINDOW_DAYS - 1).alias("window_end")
    return (
        daily.withColumn("window_start", F.explode(window_starts))
        .groupBy("model", "window_start", window_end)
        .agg(
            F.sum("calls").alias("n_predictions"),
            total("errors").alias("total_errors"),
            ratio_of_sums("latency", "timed").alias("mean_latency"),
            F.max("peak").alias("max_latency"),
        )
    )


@job
def stream_score_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    baseline_end: date = BASELINE_END,
) -> DataFrame:
    """Monitor daily score drift (PSI) against a stored baseline and maintain an alerts table.

    The baseline is profiled on the first run and then stays fixed, because the counts in the
    streaming state depend on its bins.
    """
    base_path = f"{output_folder(spark, out_dir)}/score_drift"
    baseline_table = StoredTable(spark, f"{base_path}/baseline", BIN_PROFILE_SCHEMA)
    if baseline_table.read().isEmpty():
        baseline_df = read_table(spark, data_dir, "prediction_logs").filter(
            in_baseline(baseline_end)
        )
        fitted_profiles = fit_bin_profiles(baseline_df, ["pred_score"])
        baseline_table.replace(
            records_to_dataframe(spark, fitted_profiles, BIN_PROFILE_SCHEMA)
        )
    profiles = [BinProfile(*row) for row in baseline_table.read().collect()]

    logs_df = _stream_logs_with_date(spark, data_dir, files_per_batch)
    scores_df = logs_df.filter(~in_baseline(baseline_end) & F.isnotnull("pred_score"))
    drift_df = population_stability(scores_df, profiles, [DATE]).select(
        DATE, "n_values", "psi", "status"
    )
    drift_table = KeyedTable(
        spark, f"{base_path}/days", drift_df.schema, key=[DATE], version=["n_values"]
    )
    alerts_table = StoredTable(spark, f"{base_path}/alerts", drift_df.schema)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        drift_table.merge(batch_df)
        alerts_table.replace(drift_table.read().filter("status != 'OK'"))

    run_foreach_batch(drift_df, f"{base_path}/_progress", write_batch, "update")
    return drift_table.read()
