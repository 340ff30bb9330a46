"""Aggregates that combine map-side, so that hot keys cost no more than other keys."""

from collections.abc import Sequence

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName, as_column
from driftloom.functions.conditions import Condition, flag
from driftloom.functions.numeric import ratio


def total(column: ColumnOrName) -> Column:
    """Sum the values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def share(condition: Condition) -> Column:
    """Return the fraction of all rows where the condition is true."""
    return F.avg(flag(condition))


def ratio_of_sums(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``sum(numerator) / sum(divisor)``, or null if the divisor sums to 0."""
    return ratio(total(numerator), total(divisor))


def stable_mean(column: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the mean, with an exact result for constant input.

    A plain average of identical values can have a floating-point rounding error, enough to cross
    an alert threshold zero standard deviations away.
    """
    min_value = _apply_window(F.min(column), window)
    return F.when(is_constant(column, window), min_value).otherwise(
        _apply_window(F.avg(column), window)
    )


def sample_std(column: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation: null for n < 2, exactly 0 for constant input."""
    return _zero_if_constant(F.stddev_samp(column), column, window)


def population_std(column: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the population standard deviation: exactly 0 for constant input."""
    return _zero_if_constant(F.stddev_pop(column), column, window)


def sample_skew(column: ColumnOrName) -> Column:
    """Return the bias-adjusted skewness: null for n < 3, 0 for constant input."""
    n = F.count(column).cast("double")
    adjusted = F.skewness(column) * ratio(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n < 3, None).when(is_constant(column), 0.0).otherwise(adjusted)


def first_non_null(column: ColumnOrName, order_by: Sequence[ColumnOrName]) -> Column:
    """Return the first non-null value in the given order."""
    return F.min_by(column, F.when(as_column(column).isNotNull(), F.struct(*order_by)))


def last_non_null(column: ColumnOrName, order_by: Sequence[ColumnOrName]) -> Column:
    """Return the last non-null value in the given order."""
    return F.max_by(column, F.when(as_column(column).isNotNull(), F.struct(*order_by)))


def is_constant(column: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return whether all non-null values are equal, or null if there are none."""
    return _apply_window(F.min(column), window) == _apply_window(F.max(column), window)


def _zero_if_constant(
    stddev: Column, column: ColumnOrName, window: WindowSpec | None
) -> Column:
    stddev = _apply_window(stddev, window)
    return F.when(is_constant(column, window) & stddev.isNotNull(), 0.0).otherwise(
        stddev
    )


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)
