"""Jobs that combine user profiles, events and prediction logs."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import last_non_null, total
from driftloom.functions.numeric import round_half_even
from driftloom.functions.series import rolling_mean
from driftloom.operators.aggregation import summarize, value_counts
from driftloom.operators.joins import flag_matches, merge
from driftloom.operators.ordering import Ordering, Running
from driftloom.operators.positions import POSITION, ROW_COUNT, in_slice, with_position
from driftloom.operators.selection import filter_not_null
from driftloom.sources.outputs import output_folder, write_output, write_outputs
from driftloom.sources.tables import read_distinct, read_table

PURCHASE = "purchase"


@job
def user_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write one row of features per user: activity, spend and the latest model score."""
    users = read_distinct(spark, data_dir, "user_profiles", "name", "city", "tier")
    events = read_distinct(spark, data_dir, "user_events", "user_id", "event", "amount")
    activity_aggs = {
        "n_events": F.count("event"),
        "n_purchases": F.count_if(F.col("event") == PURCHASE),
        "total_spend": F.sum("amount"),
    }
    score_aggs = {
        "latest_pred_score": last_non_null("pred_score", ["ts", "prediction_id"])
    }
    scores = summarize(
        read_table(spark, data_dir, "prediction_logs"), ["user_id"], score_aggs
    )
    features = (
        users.join(summarize(events, ["user_id"], activity_aggs), "user_id", "left")
        .join(scores, "user_id", "left")
        .fillna(0, list(activity_aggs))
    )
    return write_output(output_folder(spark, out_dir), "user_features", features)


@job
def user_prediction_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    how: Literal["inner", "left", "right", "full"] = "full",
) -> DataFrame:
    """Join users to predictions with a match indicator, and write the rows and match counts."""
    users = read_distinct(spark, data_dir, "user_profiles", "name", "tier")
    predictions = read_distinct(
        spark, data_dir, "prediction_logs", "user_id", "model", "pred_score"
    )
    joined = merge(
        users,
        predictions,
        ["user_id"],
        how,
        indicator="match_kind",
        nulls_match=False,
        skewed="right",
    )
    output_path = output_folder(spark, out_dir)
    user_predictions = write_output(output_path, "user_predictions", joined)
    write_output(
        output_path,
        "match_counts",
        summarize(user_predictions, ["match_kind"], {"n_rows": F.count("*")}),
    )
    return user_predictions


@job
def prediction_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the percentage of scored users in each tier, and write the unscored users."""
    users = read_distinct(spark, data_dir, "user_profiles", "tier").fillna(
        {"tier": "UNKNOWN"}
    )
    predictions = filter_not_null(
        read_table(spark, data_dir, "prediction_logs"), ["pred_score"]
    )
    flagged = flag_matches(users, predictions, ["user_id"], "is_scored")
    n_users = F.count("*")
    n_scored = F.count_if("is_scored")
    coverage_aggs = {
        "n_users": n_users,
        "n_with_prediction": n_scored,
        "n_without_prediction": n_users - n_scored,
        "coverage_pct": 100 * n_scored / n_users,
    }
    outputs = {
        "coverage": summarize(flagged, ["tier"], coverage_aggs),
        "unscored_users": flagged.filter("NOT is_scored").drop("is_scored"),
    }
    return write_outputs(output_folder(spark, out_dir), outputs)["coverage"]


@job
def running_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's cumulative spend and rolling mean over the last three purchases."""
    events = read_table(spark, data_dir, "user_events").filter(
        F.col("event") == PURCHASE
    )
    purchases = filter_not_null(events, ["user_id", "amount"]).drop("event")
    ordering = Ordering.measure(purchases, ["ts", "event_id"], ["user_id"])
    running_aggs = {
        "purchase_no": Running("sum", F.lit(1)),
        "cumulative_spend": Running("sum", "amount"),
    }
    spend = ordering.sliding(
        ordering.running(purchases.distinct(), running_aggs),
        lambda window_spec: {"mean_last_3": rolling_mean("amount", window_spec, 3)},
        before=2,
        position="purchase_no",
    )
    return spend.select(
        "event_id",
        "user_id",
        "purchase_no",
        "amount",
        "cumulative_spend",
        "mean_last_3",
    )


@job
def positional_event_slice(
    spark: SparkSession,
    data_dir: str,
    start: int | None = 1,
    stop: int | None = None,
    step: int = 3,
) -> DataFrame:
    """Select events by position in time order, like ``events[start:stop:step]``."""
    events = read_table(spark, data_dir, "user_events").drop("amount")
    indexed = with_position(
        events.distinct(), Ordering.measure(events, ["ts", "event_id"])
    )
    position_from_end = (F.col(POSITION) - F.col(ROW_COUNT)).alias("position_from_end")
    sliced = indexed.filter(in_slice(start, stop, step))
    return sliced.select(
        "event_id", POSITION, position_from_end, "user_id", "ts", "event"
    )


@job
def event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each event type, ignoring case."""
    events = read_distinct(spark, data_dir, "user_events", "event")
    return value_counts(events.withColumn("event", F.lower("event")), "event")


@job
def top_spenders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by spend net of refunds, breaking ties by lowest user ID."""
    events = read_distinct(spark, data_dir, "user_events", "user_id", "amount")
    spend = summarize(
        events, ["user_id"], {"net_spend": round_half_even(total("amount"), 2)}
    )
    return spend.orderBy(F.desc("net_spend"), "user_id").limit(k)
