"""Streaming jobs for loan aggregation and validation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import total
from driftloom.operators.joins import union_with_source_label
from driftloom.plans.loans.rules import APPLICATION_GATE
from driftloom.sources.outputs import run_concurrently, output_folder
from driftloom.sources.stores import StoredTable
from driftloom.sources.tables import SCHEMAS, stream_table
from driftloom.streaming.runner import (
    run_foreach_batch,
    publish_snapshots,
    create_small_state_session,
)

logger = logging.getLogger(__name__)


@job
def stream_loan_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running totals and means per feed, publishing them after each micro-batch."""
    records = stream_table(
        create_small_state_session(spark), data_dir, "loan_records", files_per_batch
    )
    totals = records.groupBy("feed").agg(
        F.count("*").alias("n_rows"),
        total("approved").alias("approved_total"),
        (total("approved") / F.count("*")).alias("approval_rate"),
        F.avg("age").alias("mean_age"),
        F.avg("income").alias("mean_income"),
    )
    return publish_snapshots(
        spark, totals, f"{output_folder(spark, out_dir)}/loan_totals"
    )


@job
def stream_loan_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Accept valid applications, quarantine the rest, and warn on batches with high null rates."""
    folder = f"{output_folder(spark, out_dir)}/loan_gate"
    schema = SCHEMAS["raw_loans"]
    accepted = StoredTable(spark, f"{folder}/accepted", schema)
    quarantine = StoredTable(spark, f"{folder}/quarantine", f"{schema}, reason string")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        actions = [
            lambda: APPLICATION_GATE.inspect(batch_df),
            lambda: accepted.append(APPLICATION_GATE.accepted(batch_df), batch_id),
            lambda: quarantine.append(APPLICATION_GATE.rejected(batch_df), batch_id),
        ]
        report, *_ = run_concurrently(spark, actions)
        for warning in report.warnings:
            logger.warning("loan gate, batch %d: %s", batch_id, warning)

    run_foreach_batch(
        stream_table(spark, data_dir, "raw_loans", files_per_batch),
        f"{folder}/_progress",
        route_batch,
    )
    outputs = {"accepted": accepted.read(), "quarantine": quarantine.read()}
    routed_df = union_with_source_label(outputs, "destination")
    return routed_df.select("line_no", "loan_id", "approved", "destination", "reason")
