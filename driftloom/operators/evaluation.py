"""Evaluation metrics for a model's predicted scores and classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftloom.functions.aggregates import ratio_of_sums
from driftloom.functions.classification import cross_entropy, is_binary
from driftloom.functions.numeric import ratio
from driftloom.operators.ordering import Ordering, Running
from driftloom.operators.pivoting import crosstab
from driftloom.scratch import checkpoint


def evaluate_binary_scores(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``n_positive``, ``log_loss`` and the exact ``auc`` of each group.

    Only rows with a 0/1 label and a score in [0, 1] are included. ROC AUC is computed from counts
    per distinct score: a positive-negative pair counts 1 if the positive scores higher, 0.5 if tied.
    """
    valid_df = df.filter(is_binary(label) & F.col(score).between(0, 1))
    counts = valid_df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_positives"),
        F.count_if(F.col(label) == 0).alias("_negatives"),
    )
    ordering = Ordering.measure(valid_df, [score], by)
    ranked = ordering.running(
        counts, {"_negatives_so_far": Running("sum", "_negatives")}
    )

    positives = F.col("_positives")
    negatives = F.col("_negatives")
    n = F.sum(positives + negatives)
    mann_whitney_u = F.sum(positives * (F.col("_negatives_so_far") - negatives / 2))
    return ranked.groupBy(*by).agg(
        n.alias("n"),
        F.sum(positives).alias("n_positive"),
        (F.sum(cross_entropy(score, positives, negatives)) / n).alias("log_loss"),
        ratio(mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)).alias(
            "auc"
        ),
    )


def confusion_matrix(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return every cell's count ``n``, with its true class's ``n_true`` and ``class_accuracy``."""
    cells = checkpoint(
        crosstab(df, actual, predicted, by).withColumnRenamed("row_total", "n_true")
    )
    n_correct = F.when(F.col(actual) == F.col(predicted), F.col("n"))
    accuracy = cells.groupBy(*by, actual).agg(
        ratio_of_sums(n_correct, "n").alias("class_accuracy")
    )
    return cells.join(accuracy, [*by, actual]).select(*cells.columns, "class_accuracy")
