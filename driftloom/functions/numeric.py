"""Arithmetic that propagates nulls and does not fail on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName, as_column
from driftloom.functions.conditions import first_match

Bound = Column | float | None


def clip(column: ColumnOrName, lower: Bound = None, upper: Bound = None) -> Column:
    """Clip values to a range, ignoring omitted or null bounds."""
    value = as_column(column)
    cases = []
    if lower is not None:
        cases.append((value < lower, lower))
    if upper is not None:
        cases.append((value > upper, upper))
    return first_match(cases, value)


def relu(column: ColumnOrName) -> Column:
    """Replace negative values with 0."""
    return clip(column, lower=0)


def ratio(
    numerator: ColumnOrName, divisor: ColumnOrName, default: float | None = None
) -> Column:
    """Divide, returning ``default`` if the divisor is 0 or either operand is null."""
    quotient = F.try_divide(numerator, divisor)
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def ratio_with_min_divisor(
    numerator: ColumnOrName, divisor: ColumnOrName, min_divisor: float = 1
) -> Column:
    """Divide by at least ``min_divisor``, so tiny divisors do not cause extreme feature values."""
    return ratio(numerator, clip(divisor, lower=min_divisor))


def modulo(dividend: ColumnOrName, divisor: Column | float) -> Column:
    """Return the remainder with the sign of the divisor, as Python's ``%`` does."""
    divisor = F.lit(divisor)
    remainder = F.try_mod(dividend, divisor)
    return F.when(
        F.signum(remainder) * F.signum(divisor) < 0, remainder + divisor
    ).otherwise(remainder)


def floor_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    value = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def round_half_even(column: ColumnOrName, digits: int = 0) -> Column:
    """Round to ``digits`` decimal places with ties to even (banker's rounding)."""
    if digits == 0:
        return F.rint(column)
    scale = 10.0**digits
    return F.rint(as_column(column) * scale) / scale


def round_down(column: ColumnOrName) -> Column:
    """Return the floor as a double, avoiding the 64-bit integer limit of Spark's ``floor``."""
    nearest = F.rint(column)
    return nearest - (nearest > as_column(column)).cast("int")


def round_up(column: ColumnOrName) -> Column:
    """Return the ceiling as a double, for values of any magnitude."""
    return -round_down(-as_column(column))


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < float("inf"), as_column(column))


def truncate(column: ColumnOrName) -> Column:
    """Truncate toward zero to an int, returning null on overflow."""
    return as_column(column).try_cast("int")


def natural_log(column: ColumnOrName) -> Column:
    """Return ln(x): negative infinity for 0 and null for negative values."""
    value = as_column(column)
    return F.when(value == 0, float("-inf")).otherwise(F.ln(value))


def magnitude_bin(column: ColumnOrName, width: float = 0.004) -> Column:
    """Map values of any magnitude to order-preserving log-scale bins of relative ``width``."""
    value = as_column(column)
    # The natural log of every positive double is greater than -750.
    bin_index = F.rint((F.ln(F.abs(value)) + 750) / width)
    return F.when(value == 0, 0.0).otherwise(F.signum(value) * bin_index)
