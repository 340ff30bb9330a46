"""Upsert late-arriving and corrected ground truth labels into stored predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.classification import is_binary
from driftloom.functions.conditions import first_match, holds
from driftloom.operators.duplicates import keep_last
from driftloom.operators.joins import flag_matches
from driftloom.operators.selection import split_into_batches
from driftloom.scratch import checkpoint
from driftloom.sources.outputs import run_concurrently, output_folder, write_output
from driftloom.sources.stores import KeyedTable, partition_by_id_range
from driftloom.sources.tables import read_distinct, read_table

CALL_COLUMNS = ("prediction_id", "model", "ts", "pred_label")
# Nulls sort first, so any feedback takes precedence over the label logged with the call.
LABEL_VERSION = ("labeled_at", "feedback_id")
STORE_SCHEMA = (
    "prediction_id bigint, model string, ts timestamp_ntz, pred_label int, true_label int, "
    "labeled_at timestamp_ntz, feedback_id bigint"
)


def labelled_predictions(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores each prediction with its latest label."""
    options = {
        "layout": partition_by_id_range(spark, "prediction_id"),
        "sort_by": "prediction_id",
    }
    return KeyedTable(
        spark, path, STORE_SCHEMA, ["prediction_id"], LABEL_VERSION, **options
    )


def get_latest_labels(feedback: DataFrame) -> DataFrame:
    """Return the latest feedback record with a valid label for each prediction."""
    return keep_last(
        feedback.filter(is_binary("true_label")), ["prediction_id"], LABEL_VERSION
    )


def read_labelled_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return calls with a valid ``label``, preferring the latest feedback to the logged label."""
    calls = read_distinct(spark, data_dir, "prediction_logs", "true_label", *columns)
    feedback = get_latest_labels(read_table(spark, data_dir, "label_feedback"))
    corrections = feedback.selectExpr("prediction_id", "true_label AS newer")
    corrected = calls.join(corrections, "prediction_id", "left")
    labelled = corrected.select(
        *columns, F.coalesce("newer", "true_label").alias("label")
    )
    return labelled.filter(is_binary("label"))


def merge_predictions(store: KeyedTable, logs: DataFrame) -> None:
    """Insert the logged calls that are not already in the store."""
    null_version_cols = (
        "CAST(NULL AS timestamp_ntz) AS labeled_at",
        "bigint(NULL) AS feedback_id",
    )
    calls = logs.selectExpr(*CALL_COLUMNS, "true_label", *null_version_cols).distinct()
    store.merge(calls.join(store.around(logs), "prediction_id", "left_anti"))


def merge_feedback(store: KeyedTable, feedback: DataFrame) -> None:
    """Merge one batch of feedback into the matching stored predictions."""
    labels = checkpoint(get_latest_labels(feedback))
    store.merge(
        store.rows_for(labels).select(*CALL_COLUMNS).join(labels, "prediction_id")
    )


def unusable_feedback(feedback: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the feedback that cannot be merged, with its rejection ``reason``."""
    invalid = ~holds(is_binary("true_label"))
    reason = first_match(
        [(invalid, "invalid_label"), ("NOT is_known", "unknown_prediction")]
    )
    flagged = flag_matches(
        feedback.distinct(), predictions, ["prediction_id"], "is_known"
    )
    return flagged.select(*feedback.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


@job
def late_label_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the predictions and upsert the latest valid label for each one from the feedback.

    Feedback with an invalid label or an unknown prediction ID is quarantined. The merge is
    idempotent, so the job can safely be rerun after an interruption.
    """
    logs = read_table(spark, data_dir, "prediction_logs")
    feedback = read_table(spark, data_dir, "label_feedback")
    folder = output_folder(spark, out_dir)
    store = labelled_predictions(spark, f"{folder}/labelled_predictions")

    def merge_all() -> None:
        merge_predictions(store, logs)
        for batch in split_into_batches(feedback, "feedback_id", batches):
            merge_feedback(store, batch)

    def quarantine_feedback() -> None:
        write_output(folder, "unusable_feedback", unusable_feedback(feedback, logs))

    run_concurrently(spark, [merge_all, quarantine_feedback])
    sources = [
        ("feedback_id IS NOT NULL", "feedback"),
        ("true_label IS NOT NULL", "log"),
    ]
    labelled = store.read().withColumn("label_source", first_match(sources, "pending"))
    return labelled.drop("feedback_id")
