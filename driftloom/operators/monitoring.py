"""Compute daily metrics, alerts and a retraining score from a prediction log.

A single aggregation reduces the log to one row per day. All later steps operate on daily time
series, whose length is bounded by the date range regardless of prediction volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from driftloom.functions.aggregates import sample_std, stable_mean
from driftloom.functions.classification import binary_metrics
from driftloom.functions.conditions import (
    first_match,
    flag,
    holds,
    matching_condition_names,
)
from driftloom.functions.numeric import ratio
from driftloom.functions.series import rolling_mean
from driftloom.operators.aggregation import summarize
from driftloom.operators.quantiles import Quantile

DATE = "log_date"
# Thresholds above which a request breaches the SLA or a replica's daily error count is high.
LATENCY_SLA_MS = 150
MAX_DAILY_ERRORS = 2
LATENCY_PERCENTILES = {"p50_latency": 0.5, "p95_latency": 0.95, "p99_latency": 0.99}
SUMMARY_METRICS = ("accuracy", "precision", "recall", "f1", *LATENCY_PERCENTILES)


@dataclass(frozen=True)
class AlertPolicy:
    """Windows and thresholds for degradation alerts. Windows count only days with traffic."""

    baseline_days: int = 30
    recent_days: int = 7
    trend_days: int = 30
    min_quality_days: int = 3
    accuracy_deviations: float = 2.0
    latency_factor: float = 1.5


@dataclass(frozen=True)
class DegradationSignal:
    """A degradation measure that adds ``points`` to the retraining score when above ``limit``."""

    measure: str
    limit: float
    points: int


@dataclass(frozen=True)
class RetrainingPolicy:
    """Degradation signals and score thresholds for the retraining recommendation."""

    signals: Sequence[DegradationSignal] = (
        DegradationSignal("acc_drop", 0.03, 40),
        DegradationSignal("latency_increase", 0.2, 20),
        DegradationSignal("positive_shift", 0.1, 30),
        DegradationSignal("volume_change", 0.3, 10),
    )
    expected_positive_rate: float = 0.65
    retrain_from: int = 50
    monitor_from: int = 25


def prediction_counters() -> dict[str, Column]:
    """Return the prediction log aggregates that need only counters and so work in streaming."""
    return {
        "n_predictions": F.count("*"),
        **binary_metrics("pred_label", "true_label"),
        "mean_pred_score": F.avg("pred_score"),
        "positive_rate": F.avg("pred_label"),
    }


def daily_metrics(logs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return volume, quality, mean outputs and exact latency percentiles per group and date."""
    latencies = {
        name: Quantile("latency_ms", q) for name, q in LATENCY_PERCENTILES.items()
    }
    dated_logs = logs.withColumn(DATE, F.to_date("ts"))
    return summarize(dated_logs, [*by, DATE], {**prediction_counters(), **latencies})


def with_alerts(
    daily: DataFrame, by: Sequence[str], policy: AlertPolicy = AlertPolicy()
) -> DataFrame:
    """Add rolling means, per-series baseline thresholds, and accuracy and latency alert flags."""
    date_window = _date_window(by)
    group_window = Window.partitionBy(*by)
    days = policy.recent_days
    accuracy = _baseline_value("accuracy", policy)
    latency = _baseline_value("p95_latency", policy)
    margin = policy.accuracy_deviations * sample_std(accuracy, group_window)
    smoothed = _with_day_numbers(daily, by).withColumns(
        {
            f"accuracy_{days}d": rolling_mean(
                "accuracy", date_window, days, policy.min_quality_days
            ),
            f"f1_{days}d": rolling_mean(
                "f1", date_window, days, policy.min_quality_days
            ),
            f"p95_latency_{days}d": rolling_mean("p95_latency", date_window, days),
            "acc_threshold": stable_mean(accuracy, group_window) - margin,
            "latency_threshold": policy.latency_factor
            * stable_mean(latency, group_window),
        }
    )
    return smoothed.drop("_day_no", "_days_left").withColumns(
        {
            "acc_alert": holds(f"accuracy_{days}d < acc_threshold"),
            "latency_alert": holds(f"p95_latency_{days}d > latency_threshold"),
        }
    )


def alert_summary(alerts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the alert days of each type and find the date of the first accuracy alert."""
    return alerts.groupBy(*by).agg(
        F.count_if("acc_alert").alias("acc_alert_days"),
        F.count_if("latency_alert").alias("latency_alert_days"),
        F.min(F.when(F.col("acc_alert"), F.col(DATE))).alias("first_acc_alert"),
    )


def current_state(
    alerts: DataFrame, by: Sequence[str], policy: AlertPolicy = AlertPolicy()
) -> DataFrame:
    """Return recent mean metrics, the accuracy trend and the latest day's alerts per series."""
    trend_point = F.when(
        F.col("_days_left") <= policy.trend_days, F.struct(DATE, "accuracy")
    )
    trend = F.sort_array(F.collect_list(trend_point))
    latest_alerts = {
        "ACCURACY_DEGRADATION": F.max_by("acc_alert", DATE),
        "HIGH_LATENCY": F.max_by("latency_alert", DATE),
    }
    aggregates = {
        **{name: F.avg(_recent_value(name, policy)) for name in SUMMARY_METRICS},
        "accuracy_trend": trend["accuracy"],
        "trend_days": F.transform(trend[DATE], lambda day: F.date_format(day, "MM-dd")),
        "active_alerts": matching_condition_names(latest_alerts),
    }
    return summarize(_with_day_numbers(alerts, by), by, aggregates)


def retraining_scores(
    daily: DataFrame,
    by: Sequence[str],
    alert_policy: AlertPolicy = AlertPolicy(),
    policy: RetrainingPolicy = RetrainingPolicy(),
) -> DataFrame:
    """Compare recent metrics with the baseline and return a retraining score and reasons per series."""

    def baseline_mean(metric: str) -> Column:
        return stable_mean(_baseline_value(metric, alert_policy))

    def recent_mean(metric: str) -> Column:
        return stable_mean(_recent_value(metric, alert_policy))

    mean_volume = F.avg("n_predictions")
    measures = {
        "acc_drop": baseline_mean("accuracy") - recent_mean("accuracy"),
        "latency_increase": ratio(
            recent_mean("p95_latency"), baseline_mean("p95_latency")
        )
        - 1,
        "positive_shift": F.abs(
            recent_mean("positive_rate") - policy.expected_positive_rate
        ),
        "volume_change": ratio(
            F.abs(recent_mean("n_predictions") - mean_volume), mean_volume
        ),
    }
    triggered = {
        signal.measure: F.col(signal.measure) > signal.limit
        for signal in policy.signals
    }
    score = sum(
        flag(triggered[signal.measure]) * signal.points for signal in policy.signals
    )
    cases = [
        (score >= policy.retrain_from, "RETRAIN"),
        (score >= policy.monitor_from, "MONITOR"),
    ]
    return summarize(_with_day_numbers(daily, by), by, measures).withColumns(
        {
            "score": score,
            "reasons": matching_condition_names(triggered),
            "recommendation": first_match(cases, "OK"),
        }
    )


def degradation_periods(
    daily: DataFrame,
    metric: str,
    by: Sequence[str],
    policy: AlertPolicy = AlertPolicy(),
) -> DataFrame:
    """Summarize, per series, the days with a full-window rolling mean below the baseline threshold."""
    group_window = Window.partitionBy(*by)
    baseline = _baseline_value(metric, policy)
    mean = stable_mean(baseline, group_window)
    std = sample_std(baseline, group_window)
    baseline_stats = {
        "baseline_mean": mean,
        "baseline_std": std,
        "threshold": mean - policy.accuracy_deviations * std,
    }
    smoothed = rolling_mean(metric, _date_window(by), policy.recent_days)
    daily_stats = _with_day_numbers(daily, by).withColumns(
        {**baseline_stats, "_smoothed": smoothed}
    )
    alert_date = F.when(F.col("_smoothed") < F.col("threshold"), F.col(DATE))
    aggregates = {
        "n_days": F.count("*"),
        **{name: F.max(name) for name in baseline_stats},
        "n_alert_days": F.count(alert_date),
        "first_alert": F.min(alert_date),
        "last_alert": F.max(alert_date),
    }
    return summarize(daily_stats, by, aggregates)


def _date_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(DATE)


def _with_day_numbers(daily: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add 1-based day numbers counted from the start and from the end of each series."""
    day_no = F.row_number().over(_date_window(by))
    n_days = F.count("*").over(Window.partitionBy(*by))
    return daily.withColumns({"_day_no": day_no, "_days_left": n_days - day_no + 1})


def _baseline_value(metric: str, policy: AlertPolicy) -> Column:
    return F.when(F.col("_day_no") <= policy.baseline_days, F.col(metric))


def _recent_value(metric: str, policy: AlertPolicy) -> Column:
    return F.when(F.col("_days_left") <= policy.recent_days, F.col(metric))
