"""User features for training: point-in-time backfills and scores pivoted by model."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.conditions import flag
from driftloom.functions.dates import whole_days_between
from driftloom.operators.joins import union_by_name
from driftloom.operators.ordering import Ordering, Running
from driftloom.operators.pivoting import LEVEL_COLUMN_SCHEMA, unstack
from driftloom.operators.selection import filter_not_null
from driftloom.plans.users.activity import PURCHASE
from driftloom.scratch import materialize
from driftloom.sources.outputs import (
    output_folder,
    publish_version,
    records_to_dataframe,
)
from driftloom.sources.tables import read_table

RECENCY_WINDOW = timedelta(days=7)
# Tie-break order for equal timestamps: a prediction's lookback window excludes events that
# expire or occur exactly at prediction time.
EXPIRY, CALL, EVENT = range(3)


def _build_timeline(predictions: DataFrame, events: DataFrame) -> DataFrame:
    """Union predictions, events and a recency-window expiry row per event with a non-null type."""
    expiries = filter_not_null(events, ["event"]).select("user_id", "event_id", "ts")
    dfs_by_step = {
        EXPIRY: expiries.withColumn("ts", F.col("ts") + RECENCY_WINDOW),
        CALL: predictions,
        EVENT: events,
    }
    timeline = union_by_name(
        df.withColumn("step", F.lit(step)) for step, df in dfs_by_step.items()
    )
    return timeline.withColumn("id", F.coalesce("prediction_id", "event_id"))


@job
def user_feature_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill point-in-time user features for each prediction without leaking future events.

    To avoid a join, predictions and events are unioned into one timeline per user and features are
    computed as running aggregates. Timelines of high-volume users are split into blocks.
    """
    predictions = read_table(spark, data_dir, "prediction_logs").select(
        "prediction_id", "user_id", "ts"
    )
    events = filter_not_null(read_table(spark, data_dir, "user_events"), ["user_id"])
    has_event_type = flag(F.isnotnull("event"))
    is_purchase = F.col("event") == PURCHASE
    running_aggs = {
        "n_events": Running("sum", has_event_type),
        "n_events_7d": Running("sum", has_event_type - flag(F.col("step") == EXPIRY)),
        "n_purchases": Running("sum", flag(is_purchase)),
        "total_spend": Running("sum", F.zeroifnull("amount")),
    }
    last_purchase_agg = {"bought_at": Running("max", F.when(is_purchase, F.col("ts")))}
    ordering = Ordering.measure(
        _build_timeline(predictions, events), ["ts", "step", "id"], ["user_id"]
    )
    history = ordering.running(
        _build_timeline(predictions.distinct(), events.distinct()),
        running_aggs | last_purchase_agg,
    )
    features = history.filter(F.col("step") == CALL).select(
        *predictions.columns,
        *running_aggs,
        whole_days_between("bought_at", "ts").alias("days_since_purchase"),
    )
    return publish_version(f"{output_folder(spark, out_dir)}/call_features", features)


@job
def user_score_unstack(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot each user's mean score and prediction count by model.

    Publishes a wide table with one column per model and measure, plus a column metadata table. The
    result has one array per measure in model order, with margins over all of a user's predictions.
    """
    logs = filter_not_null(
        read_table(spark, data_dir, "prediction_logs"), ["user_id", "pred_score"]
    )
    predictions = logs.select(
        "prediction_id", "user_id", "model", "pred_score"
    ).distinct()
    measures = {"mean_score": F.avg("pred_score"), "n_calls": F.count("*")}
    scores = materialize(predictions.drop("prediction_id"))
    pivoted, columns = unstack(
        scores, "user_id", "model", measures, zero_when_empty=["n_calls"]
    )
    output_path = output_folder(spark, out_dir)
    column_metadata = records_to_dataframe(spark, columns, LEVEL_COLUMN_SCHEMA)
    publish_version(f"{output_path}/user_score_columns", column_metadata)
    means, counts = (
        F.array(*(column.name for column in columns if column.measure == name))
        for name in measures
    )
    return publish_version(f"{output_path}/user_scores", pivoted).select(
        "user_id",
        means.cast("array<double>").alias("mean_scores"),
        counts.cast("array<bigint>").alias("n_calls"),
        "mean_score_all",
        "n_calls_all",
    )
