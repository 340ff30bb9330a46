"""Model evaluation against ground truth, and model comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftloom.catalog import job
from driftloom.functions.aggregates import last_non_null
from driftloom.functions.classification import binary_metrics
from driftloom.functions.conditions import first_match, holds
from driftloom.functions.numeric import ratio
from driftloom.operators.aggregation import summarize
from driftloom.operators.evaluation import confusion_matrix, evaluate_binary_scores
from driftloom.operators.ordering import Ordering
from driftloom.operators.positions import POSITION, with_position
from driftloom.operators.selection import filter_not_null
from driftloom.sources.tables import read_table

# Leaderboard score weights for accuracy and inverse latency.
ACCURACY_WEIGHT = 0.7
SPEED_WEIGHT = 0.3
FAST_LATENCY_THRESHOLD_MS = 100


@job
def model_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cross-entropy and exact ROC AUC for each model."""
    logs = read_table(
        spark, data_dir, "prediction_logs", where="pred_score BETWEEN 0 AND 1"
    )
    monthly_logs = logs.withColumn("month_start", F.trunc("ts", "month"))
    return evaluate_binary_scores(
        monthly_logs, "pred_score", "true_label", ["model", "month_start"]
    )


@job
def class_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each multi-class model's full confusion matrix and accuracy per true class."""
    predictions = read_table(spark, data_dir, "class_predictions")
    return confusion_matrix(predictions, "true_label", "pred_label", ["model"])


@job
def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank registered models by observed accuracy and latency, and include declared accuracy."""
    registry = read_table(spark, data_dir, "model_registry").selectExpr(
        "model_id", "version", "deployed", "accuracy AS declared_accuracy"
    )
    logs = read_table(spark, data_dir, "prediction_logs").withColumnRenamed(
        "model", "model_id"
    )
    aggregations = {
        "n_predictions": F.count("*"),
        "observed_accuracy": binary_metrics("pred_label", "true_label")["accuracy"],
        "mean_latency": F.avg("latency_ms"),
    }
    score = ACCURACY_WEIGHT * F.col("observed_accuracy") + ratio(
        F.lit(SPEED_WEIGHT), "mean_latency"
    )
    leaderboard = (
        registry.join(summarize(logs, ["model_id"], aggregations), "model_id", "left")
        .fillna({"n_predictions": 0})
        .withColumns(
            {
                "score": score,
                "is_fast": holds(F.col("mean_latency") < FAST_LATENCY_THRESHOLD_MS),
            }
        )
    )
    sort_keys = {"is_unscored": F.isnull("score"), "shortfall": -F.col("score")}
    with_sort_keys = leaderboard.withColumns(sort_keys)
    ordering = Ordering.measure(
        with_sort_keys, [*sort_keys, "model_id"], n_rows=registry.count()
    )
    rank = (F.col(POSITION) + 1).cast("int").alias("place")
    return with_position(with_sort_keys, ordering).select(*leaderboard.columns, rank)


@job
def model_head_to_head(
    spark: SparkSession, data_dir: str, model_a: str = "alder", model_b: str = "birch"
) -> DataFrame:
    """Compare two models' latest scores per user; the higher wins and ties go to ``model_a``."""
    model = F.col("model")
    logs = read_table(spark, data_dir, "prediction_logs").filter(
        model.isin(model_a, model_b)
    )
    latest_scores = {
        column: last_non_null(
            F.when(model == name, F.col("pred_score")), ["ts", "prediction_id"]
        )
        for column, name in {"pred_score_a": model_a, "pred_score_b": model_b}.items()
    }
    paired_scores = filter_not_null(
        summarize(logs, ["user_id"], latest_scores), list(latest_scores)
    )
    return paired_scores.withColumn(
        "winner", first_match([("pred_score_a >= pred_score_b", "a")], "b")
    )
