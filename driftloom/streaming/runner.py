"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from driftloom.session import SHUFFLE_PARTITIONS, clone_session
from driftloom.sources.stores import StoredTable

INTERVAL_SETTING = "spark.driftloom.streamInterval"
MAX_STATE_PARTITIONS = 256


def create_small_state_session(spark: SparkSession) -> SparkSession:
    """Return a session with capped shuffle partitions for a low-cardinality streaming aggregation.

    A streaming query fixes its shuffle partition count at startup, never coalesces partitions, and
    writes files for each in every batch. A count tuned for large shuffles adds too much overhead.
    """
    configured_count = int(spark.conf.get(SHUFFLE_PARTITIONS))
    capped_count = min(
        configured_count, spark.sparkContext.defaultParallelism, MAX_STATE_PARTITIONS
    )
    return (
        spark
        if capped_count == configured_count
        else clone_session(spark, {SHUFFLE_PARTITIONS: str(capped_count)})
    )


def run_foreach_batch(
    stream: DataFrame,
    checkpoint_dir: str,
    handle_batch: Callable[[DataFrame, int], object],
    output_mode: Literal["append", "update", "complete"] = "append",
) -> None:
    """Call ``handle_batch`` with each micro-batch and its batch ID until the query terminates.

    After a failure, the uncommitted batch is replayed with the same ID and rows.
    """
    spark = stream.sparkSession
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_snapshots(
    spark: SparkSession,
    aggregates: DataFrame,
    path: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Write a full snapshot of a small streaming aggregate after each batch and return the latest.

    ``transform`` is applied to each snapshot and may use operations unsupported on streams.
    """
    empty_df = spark.read.schema(aggregates.schema).parquet()
    snapshot = StoredTable(spark, path, transform(empty_df).schema)
    # Republish replayed batches, since Spark commits a batch's state only when it is computed.
    checkpoint_dir = f"{path}/_progress"
    run_foreach_batch(
        aggregates,
        checkpoint_dir,
        lambda batch_df, _: snapshot.replace(transform(batch_df)),
        "complete",
    )
    return snapshot.read()
