"""Rolling and lagged expressions over an ordered window.

Use a plain window for series whose size is bounded by their time grain, such as one row per day.
For raw rows, get the window from :meth:`driftloom.operators.ordering.Ordering.sliding`.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from driftloom.functions.aggregates import sample_std, stable_mean
from driftloom.functions.columns import ColumnOrName, as_column
from driftloom.functions.numeric import ratio


def rolling_mean(
    column: ColumnOrName, window: WindowSpec, n_rows: int, min_values: int | None = None
) -> Column:
    """Return the mean of the last ``n_rows`` rows.

    The result is null with fewer than ``min_values`` non-null values (default: ``n_rows``).
    """
    frame = window.rowsBetween(1 - n_rows, 0)
    return F.when(
        F.count(column).over(frame) >= (min_values or n_rows),
        stable_mean(column, frame),
    )


def rolling_std(
    column: ColumnOrName, window: WindowSpec, n_rows: int, min_values: int | None = None
) -> Column:
    """Return the rolling sample standard deviation; parameters match :func:`rolling_mean`."""
    frame = window.rowsBetween(1 - n_rows, 0)
    return F.when(
        F.count(column).over(frame) >= (min_values or n_rows), sample_std(column, frame)
    )


def expanding_mean(column: ColumnOrName, window: WindowSpec) -> Column:
    """Return the cumulative mean up to and including the current row."""
    return F.avg(column).over(window.rowsBetween(Window.unboundedPreceding, 0))


def shift(column: ColumnOrName, window: WindowSpec, offset: int = 1) -> Column:
    """Return the value ``offset`` rows earlier, or later if ``offset`` is negative."""
    return F.lag(column, offset).over(window)


def difference(column: ColumnOrName, window: WindowSpec, offset: int = 1) -> Column:
    """Return the current value minus the value ``offset`` rows earlier."""
    return as_column(column) - shift(column, window, offset)


def percent_change(column: ColumnOrName, window: WindowSpec, offset: int = 1) -> Column:
    """Return the percent change from ``offset`` rows earlier, without filling gaps first."""
    return ratio(
        100 * difference(column, window, offset), shift(column, window, offset)
    )


def rows_since(event: Column, window: WindowSpec, from_start: bool = True) -> Column:
    """Count the rows since ``event`` was last true, returning 0 on the event row itself.

    Before the first event, the count starts at 1, or is null if ``from_start`` is false.
    """
    expanding_frame = window.rowsBetween(Window.unboundedPreceding, 0)
    row_number = F.row_number().over(window)
    last_event_row = F.max(F.when(event, row_number)).over(expanding_frame)
    return row_number - (
        F.coalesce(last_event_row, F.lit(0)) if from_start else last_event_row
    )
