"""Error history of serving replicas, updated incrementally as their reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.operators.joins import join_null_safe
from driftloom.operators.monitoring import MAX_DAILY_ERRORS
from driftloom.scratch import checkpoint
from driftloom.sources.outputs import output_folder
from driftloom.sources.stores import KeyedTable, StoredTable, partition_by_id_range
from driftloom.sources.tables import stream_table
from driftloom.streaming.runner import run_foreach_batch

REPLICA = "replica_id"
DAY_SCHEMA = "replica_id bigint, day date, error_count bigint"
STATE_SCHEMA = (
    "replica_id bigint, first_date date, last_date date, n_high_days bigint, "
    "last_high_date date, days_since int, batch_no bigint"
)


def _daily_errors(errors_df: DataFrame) -> DataFrame:
    return errors_df.groupBy(REPLICA, "day").agg(
        F.sum("error_count").alias("error_count")
    )


def _aggregate_error_state(daily_df: DataFrame) -> DataFrame:
    high_error_day = F.when(F.col("error_count") > MAX_DAILY_ERRORS, F.col("day"))
    first_date = F.min("day")
    last_date = F.max("day")
    last_high_date = F.max(high_error_day)
    return daily_df.groupBy(REPLICA).agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.count(high_error_day).alias("n_high_days"),
        last_high_date.alias("last_high_date"),
        F.datediff(
            last_date, F.coalesce(last_high_date, F.date_sub(first_date, 1))
        ).alias("days_since"),
    )


@job
def stream_replica_error_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the days since each replica's last high-error day, upserting every state change.

    A late report can push any past day over the threshold, so every batch's daily sums are
    retained. Reports are aggregated before any shuffle to avoid skew from high-volume replicas.
    """
    base_dir = f"{output_folder(spark, out_dir)}/replica_errors"
    table_options = {
        "layout": partition_by_id_range(spark, REPLICA),
        "sort_by": REPLICA,
    }
    daily_sums = StoredTable(
        spark, f"{base_dir}/daily_sums", DAY_SCHEMA, **table_options
    )
    states = KeyedTable(
        spark,
        f"{base_dir}/state",
        STATE_SCHEMA,
        key=[REPLICA],
        version=["batch_no"],
        **table_options,
    )

    def update_state(batch_df: DataFrame, batch_id: int) -> None:
        # The daily sums are written last, so they act as the batch's commit marker.
        if daily_sums.holds(batch_id):
            return
        new_sums = checkpoint(
            _daily_errors(batch_df.withColumn("day", F.to_date("ts")))
        )
        existing_sums = daily_sums.around(new_sums).join(new_sums, REPLICA, "left_semi")
        new_states = _aggregate_error_state(
            _daily_errors(new_sums.unionByName(existing_sums))
        )
        changed_states = join_null_safe(
            new_states, states.rows_for(new_sums), new_states.columns, "left_anti"
        )
        states.merge(
            changed_states.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        )
        daily_sums.append(new_sums, batch_id)

    reports = stream_table(spark, data_dir, "serving_stats", files_per_batch)
    run_foreach_batch(reports, f"{base_dir}/_progress", update_state)
    return states.read().drop("batch_no")
