"""Exactly-once tables built from at-least-once streams of predictions and ground-truth labels.

Duplicates and labels can arrive arbitrarily late, so no watermark could safely expire an ID. IDs
are therefore looked up in the stored tables, which already contain them, not in the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.classification import is_binary
from driftloom.operators.joins import union_by_name
from driftloom.plans.calls.labels import CALL_COLUMNS
from driftloom.scratch import checkpoint
from driftloom.sources.outputs import run_concurrently, output_folder
from driftloom.sources.stores import (
    StoredTable,
    partition_by_day,
    partition_by_id_range,
)
from driftloom.sources.tables import stream_table
from driftloom.streaming.runner import run_foreach_batch

CALL_ID = "prediction_id"
PAIR_SCHEMA = (
    "feedback_id bigint, prediction_id bigint, model string, ts timestamp_ntz, "
    "labeled_at timestamp_ntz, pred_label int, true_label int, is_correct boolean"
)


def _filter_new_rows(
    batch_df: DataFrame, table: StoredTable, join_key: str
) -> DataFrame:
    """Return the distinct rows whose key is not yet in the table, making replays idempotent."""
    return batch_df.distinct().join(table.around(batch_df), join_key, "left_anti")


@job
def stream_prediction_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Store each prediction exactly once, regardless of how late its duplicates arrive."""
    logs = stream_table(spark, data_dir, "prediction_logs", files_per_batch)
    path = f"{output_folder(spark, out_dir)}/unique_calls"
    # Duplicates share a timestamp, so day partitions prune the lookup even if IDs are random.
    calls = StoredTable(
        spark, path, logs.schema, partition_by_day("ts"), sort_by=CALL_ID
    )
    run_foreach_batch(
        logs,
        f"{path}/_progress",
        lambda batch_df, _: calls.append(_filter_new_rows(batch_df, calls, CALL_ID)),
    )
    return calls.read()


@job
def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join each valid label to its prediction as soon as both have arrived."""
    call_stream = stream_table(spark, data_dir, "prediction_logs", files_per_batch)
    call_stream = call_stream.select(*CALL_COLUMNS)
    label_stream = stream_table(spark, data_dir, "label_feedback", files_per_batch)
    base_dir = f"{output_folder(spark, out_dir)}/label_join"
    table_options = {
        "layout": partition_by_id_range(spark, CALL_ID),
        "sort_by": CALL_ID,
    }
    calls = StoredTable(spark, f"{base_dir}/calls", call_stream.schema, **table_options)
    labels = StoredTable(
        spark, f"{base_dir}/labels", label_stream.schema, **table_options
    )
    pairs = StoredTable(spark, f"{base_dir}/pairs", PAIR_SCHEMA, **table_options)

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_calls = batch_df.filter(F.isnull("feedback_id")).select(*CALL_COLUMNS)
        incoming_labels = batch_df.filter(is_binary("true_label")).select(
            *label_stream.columns
        )
        new_calls, new_labels = run_concurrently(
            spark,
            [
                lambda: checkpoint(_filter_new_rows(incoming_calls, calls, CALL_ID)),
                lambda: checkpoint(
                    _filter_new_rows(incoming_labels, labels, "feedback_id")
                ),
            ],
        )
        matched_dfs = [
            new_labels.join(
                union_by_name([new_calls, calls.around(new_labels)]), CALL_ID
            ),
            new_calls.join(labels.around(new_calls), CALL_ID),
        ]
        # Write the pairs first: once either side is stored, a replay no longer treats it as new.
        new_pairs = union_by_name(matched_dfs).withColumn(
            "is_correct", F.expr("pred_label = true_label")
        )
        pairs.append(new_pairs, batch_id)
        run_concurrently(
            spark, [lambda: calls.append(new_calls), lambda: labels.append(new_labels)]
        )

    run_foreach_batch(
        union_by_name([call_stream, label_stream]), f"{base_dir}/_progress", join_batch
    )
    return pairs.read()
