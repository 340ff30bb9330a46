"""Daily performance metrics, alerts and retraining signals for binary classifiers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from driftloom.catalog import job
from driftloom.operators.census import PROFILE_SCHEMA, profile_table
from driftloom.operators.drift import BinProfile
from driftloom.operators.monitoring import (
    DATE,
    AlertPolicy,
    alert_summary,
    current_state,
    daily_metrics,
    retraining_scores,
    with_alerts,
)
from driftloom.plans.calls.profiles import MEASURES
from driftloom.plans.monitoring.drift import (
    BASELINE_END,
    MONITORED_FEATURES,
    in_baseline,
    weekly_stability,
)
from driftloom.session import spread
from driftloom.sources.outputs import (
    run_concurrently,
    output_folder,
    records_to_dataframe,
    write_output,
    write_outputs,
)
from driftloom.sources.tables import read_table

BY_MODEL = ("model",)


def run_monitoring(
    logs: DataFrame,
    folder: str,
    baseline_end: date,
    policy: AlertPolicy = AlertPolicy(),
) -> dict[str, DataFrame]:
    """Write all monitoring reports to ``folder``, overwriting those from earlier runs.

    Returns ``daily_metrics``, ``alert_days``, ``current_state``, ``retraining``, ``weekly_drift``
    and ``log_profile``, each read back from ``folder``.
    """

    def write_performance_reports() -> dict[str, DataFrame]:
        alerts = with_alerts(daily_metrics(logs, BY_MODEL), BY_MODEL, policy)
        daily = write_output(folder, "daily_metrics", alerts)
        summaries = {
            "alert_days": alert_summary(daily, BY_MODEL),
            "current_state": current_state(daily, BY_MODEL, policy),
            "retraining": retraining_scores(daily, BY_MODEL, policy),
        }
        return {"daily_metrics": daily, **write_outputs(folder, summaries)}

    def write_distribution_reports() -> dict[str, DataFrame]:
        log_profile = profile_table(
            spread(logs, "prediction_id"), MEASURES, in_baseline(baseline_end)
        )
        bin_profiles = [
            BinProfile.of(name, log_profile.baseline[name])
            for name in MONITORED_FEATURES
        ]
        reports = {
            "weekly_drift": weekly_stability(logs, bin_profiles, baseline_end),
            "log_profile": records_to_dataframe(
                logs.sparkSession, log_profile.columns, PROFILE_SCHEMA
            ),
        }
        return write_outputs(folder, reports)

    results = run_concurrently(
        logs.sparkSession, [write_performance_reports, write_distribution_reports]
    )
    return {name: report for result in results for name, report in result.items()}


@job
def model_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baseline_end: date = BASELINE_END,
) -> DataFrame:
    """Write all monitoring reports and return each model's daily metrics with their alerts."""
    logs = read_table(spark, data_dir, "prediction_logs")
    daily = run_monitoring(logs, output_folder(spark, out_dir), baseline_end)[
        "daily_metrics"
    ]
    metrics = ["accuracy", "f1", "p95_latency"]
    alerts = ["acc_threshold", "latency_threshold", "acc_alert", "latency_alert"]
    return daily.select(
        "model", DATE, *metrics, *(f"{name}_7d" for name in metrics), *alerts
    )


@job
def daily_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily classification, score and latency metrics across all models."""
    return daily_metrics(read_table(spark, data_dir, "prediction_logs"))


@job
def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 7-day average metrics, 30-day accuracy trend and active alerts."""
    daily = daily_metrics(read_table(spark, data_dir, "prediction_logs"), BY_MODEL)
    return current_state(with_alerts(daily, BY_MODEL), BY_MODEL)


@job
def retraining_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's degradation from 0 to 100 and recommend whether to retrain it."""
    daily = daily_metrics(read_table(spark, data_dir, "prediction_logs"), BY_MODEL)
    return retraining_scores(daily, BY_MODEL)
