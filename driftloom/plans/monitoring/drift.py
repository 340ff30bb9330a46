"""Feature, prediction and concept drift detection."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.classification import is_binary
from driftloom.functions.conditions import first_match
from driftloom.functions.dates import WEEK, timestamp_literal
from driftloom.operators.aggregation import summarize
from driftloom.operators.concept_drift import (
    DriftTestConfig,
    input_bins,
    detect_outcome_drift,
)
from driftloom.operators.drift import (
    BinProfile,
    fit_bin_profiles,
    ks_statistic,
    compute_mean_shift,
    population_stability,
)
from driftloom.operators.joins import union_by_name, union_with_source_label
from driftloom.operators.monitoring import DATE
from driftloom.plans.calls.labels import read_labelled_calls
from driftloom.scratch import materialize
from driftloom.sources.tables import read_table

MODEL_INPUTS = ("feature_age", "feature_income")
MONITORED_FEATURES = (*MODEL_INPUTS, "pred_score")
# Last day of the baseline (the first 30 days in production) that later traffic is compared with.
BASELINE_END = date(2024, 1, 30)
# Bin proportions are too noisy in weeks with fewer rows than this.
MIN_WEEKLY_ROWS = 100
# Deliberately low: weak evidence of a model change is enough to stop relying on its predictions.
CHANGED_MODEL_Z_SCORE = 2.0


def in_baseline(baseline_end: date) -> Column:
    """Return whether a call was made on or before the baseline's last day."""
    return F.col("ts") < timestamp_literal(baseline_end + timedelta(days=1))


def weekly_stability(
    logs: DataFrame, profiles: Sequence[BinProfile], baseline_end: date
) -> DataFrame:
    """Return the PSI of each monitored feature for the weeks that end after the baseline."""
    first_day = baseline_end + timedelta(days=1)
    first_monday = first_day - timedelta(days=first_day.weekday())
    current_logs = logs.filter(F.col("ts") >= timestamp_literal(first_monday))
    weekly_logs = current_logs.withColumn("week_end", WEEK.label(WEEK.number("ts")))
    stability = population_stability(weekly_logs, profiles, ["week_end"])
    return stability.filter(F.col("n_rows") >= MIN_WEEKLY_ROWS).drop("n_rows")


@job
def weekly_feature_drift(
    spark: SparkSession, data_dir: str, baseline_end: date = BASELINE_END
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of input features and scores."""
    logs = read_table(spark, data_dir, "prediction_logs")
    profiles = fit_bin_profiles(
        logs.filter(in_baseline(baseline_end)), MONITORED_FEATURES
    )
    return weekly_stability(logs, profiles, baseline_end)


@job
def feature_ks_drift(
    spark: SparkSession, data_dir: str, baseline_end: date = BASELINE_END
) -> DataFrame:
    """Measure each model's input and score drift with the exact Kolmogorov-Smirnov statistic."""
    logs = read_table(spark, data_dir, "prediction_logs")
    return ks_statistic(logs, MONITORED_FEATURES, in_baseline(baseline_end), ["model"])


@job
def feature_mean_shift(
    spark: SparkSession, data_dir: str, baseline_end: date = BASELINE_END
) -> DataFrame:
    """Alert when a feature's daily mean is over 0.5 standard deviations from the baseline mean."""
    logs = read_table(spark, data_dir, "prediction_logs").withColumn(
        DATE, F.to_date("ts")
    )
    is_baseline = in_baseline(baseline_end)
    return compute_mean_shift(
        logs.filter(is_baseline), logs.filter(~is_baseline), MONITORED_FEATURES, [DATE]
    )


@job
def concept_drift_check(
    spark: SparkSession, data_dir: str, baseline_days: int = 30, min_shift: float = 0.02
) -> DataFrame:
    """Detect concept drift per model: a change from the baseline in labels for similar inputs.

    Every period after a model's baseline is tested using the latest ground truth. A model's row
    describes the period with the strongest evidence and lists all ``drifted_periods``. Its status
    is ``CONCEPT_DRIFT``, ``OK`` or ``TOO_FEW_LABELS``.

    The predicted label is a proxy for unlogged inputs, but only in periods where its relationship
    to the logged inputs is unchanged. ``compared_on`` indicates whether it was used.
    """
    logs = read_table(spark, data_dir, "prediction_logs")
    calls = read_labelled_calls(
        spark, data_dir, "model", "ts", "pred_label", *MODEL_INPUTS
    )
    group_columns = (
        F.to_date("ts").alias(DATE),
        *input_bins(logs, MODEL_INPUTS),
        "pred_label",
        "label",
    )
    counts = materialize(
        calls.groupBy("model", *group_columns).agg(F.count("*").alias("n"))
    )
    config = DriftTestConfig(baseline_days=baseline_days, min_shift=min_shift)

    def detect_drift(df: DataFrame, outcome: str, *covariates: str) -> DataFrame:
        return detect_outcome_drift(
            df, MODEL_INPUTS, outcome, DATE, ["model"], covariates, config
        )

    prediction_counts = counts.filter(is_binary("pred_label"))
    period_columns = ["first_day", "last_day"]
    changed_models = detect_drift(prediction_counts, "pred_label").filter(
        F.col("z_score") > CHANGED_MODEL_Z_SCORE
    )
    drift_given_prediction = detect_drift(prediction_counts, "label", "pred_label")
    comparisons = {
        "inputs": detect_drift(counts, "label"),
        "inputs_and_decision": drift_given_prediction.join(
            changed_models, ["model", *period_columns], "left_anti"
        ),
    }
    periods = union_with_source_label(comparisons, "compared_on")

    stats = F.struct(*periods.drop("model", "drifted").columns)
    drifted_periods = F.collect_set(
        F.when(F.col("drifted"), F.concat_ws("/", *period_columns))
    )
    model_summary = summarize(
        union_by_name([periods, logs.select("model").distinct()]),
        ["model"],
        {
            "strongest": F.max_by(
                stats, F.struct("drifted", "z_score", "n_current", stats)
            ),
            "drifted_periods": F.sort_array(drifted_periods),
        },
    ).select("model", "strongest.*", "drifted_periods")
    status_rules = [
        ("z_score IS NULL", "TOO_FEW_LABELS"),
        ("size(drifted_periods) > 0", "CONCEPT_DRIFT"),
    ]
    return model_summary.withColumn("status", first_match(status_rules, "OK"))
