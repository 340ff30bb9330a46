"""Aggregates that evaluate a binary classifier, with 1 as the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName, as_column
from driftloom.functions.numeric import ratio

# Keeps the logarithm finite for scores of exactly 0 and 1.
LOG_EPSILON = 1e-10


def is_binary(column: ColumnOrName) -> Column:
    """Return whether a label is 0 or 1."""
    return as_column(column).isin(0, 1)


def binary_metrics(predicted: ColumnOrName, actual: ColumnOrName) -> dict[str, Column]:
    """Return ``n_labeled``, ``accuracy``, ``precision``, ``recall`` and ``f1``.

    Only rows where both labels are 0 or 1 are counted. Accuracy is null if there are no such
    rows; precision, recall and F1 default to 0 when undefined.
    """
    predicted, actual = as_column(predicted), as_column(actual)
    tp, fp, fn, tn = (
        F.count_if((predicted == pred) & (actual == label))
        for pred in (1, 0)
        for label in (1, 0)
    )
    correct, incorrect = tp + tn, fp + fn
    return {
        "n_labeled": correct + incorrect,
        "accuracy": ratio(correct, correct + incorrect),
        "precision": ratio(tp, tp + fp, default=0.0),
        "recall": ratio(tp, tp + fn, default=0.0),
        "f1": ratio(2 * tp, 2 * tp + incorrect, default=0.0),
    }


def cross_entropy(
    score: ColumnOrName, n_positive: Column, n_negative: Column
) -> Column:
    """Return the total log loss for a score, given its positive and negative example counts."""
    score = as_column(score)
    return -(
        n_positive * F.ln(score + LOG_EPSILON)
        + n_negative * F.ln(1 - score + LOG_EPSILON)
    )
