"""Model accuracy degradation by user segment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import ratio_of_sums, total
from driftloom.functions.classification import is_binary
from driftloom.functions.conditions import holds
from driftloom.functions.text import normalize
from driftloom.operators.monitoring import DATE, AlertPolicy
from driftloom.plans.calls.labels import read_labelled_calls
from driftloom.plans.users.cleaning import normalize_city
from driftloom.scratch import materialize
from driftloom.sources.tables import read_distinct

UNKNOWN_SEGMENT = "unknown"
# Floating-point tolerance, so a drop exactly at the threshold does not trigger an alert.
ROUNDING_MARGIN = 1e-9


@job
def segment_accuracy_decay(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = AlertPolicy.baseline_days,
    recent_days: int = AlertPolicy.recent_days,
    min_calls: int = 100,
    max_drop: float = 0.03,
) -> DataFrame:
    """Compare each model's recent and baseline accuracy for every user tier and city.

    The periods are the model's first and last days with labelled calls, and may overlap. An alert
    requires at least ``min_calls`` in each period and an accuracy drop above ``max_drop``.
    """
    daily_counts = materialize(_daily_accuracy_counts(spark, data_dir))
    model_window = Window.partitionBy("model")
    periods = {
        "baseline": F.row_number().over(model_window.orderBy(DATE)) <= baseline_days,
        "recent": F.row_number().over(model_window.orderBy(F.desc(DATE)))
        <= recent_days,
    }
    period_days = (
        daily_counts.select("model", DATE)
        .distinct()
        .withColumns(periods)
        .filter("baseline OR recent")
    )
    n_calls, n_correct = (
        {period: F.when(F.col(period), F.col(name)) for period in periods}
        for name in ("n", "hits")
    )
    segment_metrics = (
        daily_counts.join(period_days, ["model", DATE])
        .groupBy("model", "dimension", "segment")
        .agg(
            *(total(n_calls[period]).alias(f"n_{period}") for period in periods),
            *(
                ratio_of_sums(n_correct[period], n_calls[period]).alias(
                    f"{period}_accuracy"
                )
                for period in periods
            ),
        )
    )
    accuracy_drop = F.col("baseline_accuracy") - F.col("recent_accuracy")
    should_alert = (F.least("n_baseline", "n_recent") >= min_calls) & (
        accuracy_drop > max_drop + ROUNDING_MARGIN
    )
    return segment_metrics.withColumns(
        {"acc_drop": accuracy_drop, "alert": holds(should_alert)}
    )


def _daily_accuracy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and correct predictions by model, day and segment.

    Calls are pre-aggregated per user so that high-volume users do not skew the profile join.
    """
    calls = read_labelled_calls(spark, data_dir, "model", "ts", "user_id", "pred_label")
    counts_by_user = (
        calls.filter(is_binary("pred_label"))
        .groupBy("user_id", "model", F.to_date("ts").alias(DATE))
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.expr("pred_label = label")).alias("hits"),
        )
    )
    users = read_distinct(spark, data_dir, "user_profiles", "tier", "city")
    segments = F.create_map(
        F.lit("tier"), normalize("tier"), F.lit("city"), normalize_city()
    )
    return (
        counts_by_user.join(users, "user_id", "left")
        .select("*", F.explode(segments).alias("dimension", "segment"))
        .fillna({"segment": UNKNOWN_SEGMENT})
        .groupBy("model", DATE, "dimension", "segment")
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    )
