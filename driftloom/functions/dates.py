"""Parsing, arithmetic and bucketing for timezone-naive timestamps (``timestamp_ntz``)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftloom.functions.columns import ColumnOrName, as_column
from driftloom.functions.conditions import lookup
from driftloom.functions.numeric import floor_divide

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
EPOCH = date(1970, 1, 1)
SATURDAY = 5


def timestamp_literal(value: date) -> Column:
    """Convert a date (at midnight) or a datetime to a timezone-naive timestamp literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_timestamp(column: ColumnOrName, time_optional: bool = False) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``; return null for other formats or invalid values."""
    text = as_column(column)
    pattern = rf"\A{DATE_PATTERN}( {TIME_PATTERN}){'?' if time_optional else ''}\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_timestamp(column: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse mixed-format timestamps, using the first matching format for each value."""
    candidates = (F.try_to_timestamp(column, F.lit(pattern)) for pattern in formats)
    return F.coalesce(*candidates).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(column: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the epoch, regardless of the session time zone."""
    elapsed = as_column(column).cast("timestamp_ntz") - timestamp_literal(EPOCH)
    return F.call_function("div", elapsed, F.lit(timedelta(microseconds=1)))


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the 24-hour days from ``start`` to ``end``, rounding toward negative infinity."""
    elapsed = epoch_micros(end) - epoch_micros(start)
    return floor_divide(elapsed, to_micros(timedelta(days=1))).cast("int")


def is_weekend(column: ColumnOrName) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return F.weekday(column) >= SATURDAY


def calendar_fields(column: ColumnOrName) -> dict[str, Column]:
    """Return year, month, day, hour, the English weekday name and the weekend flag."""
    return {
        "year": F.year(column),
        "month": F.month(column),
        "day": F.dayofmonth(column),
        "hour": F.hour(column),
        "weekday": F.date_format(F.to_date(column), "EEEE"),
        "is_weekend": is_weekend(column),
    }


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range; a bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def month(cls, year: int, month: int) -> "DateSpan":
        """Return the date range of a calendar month."""
        next_month_start = date(year + month // 12, month % 12 + 1, 1)
        return cls(date(year, month, 1), next_month_start - timedelta(days=1))

    def contains(self, column: ColumnOrName) -> Column:
        """Check whether a timestamp is in range, using plain comparisons for predicate pushdown."""
        ts = as_column(column)
        in_range = ts.isNotNull()
        if self.first:
            in_range &= ts >= timestamp_literal(self.first)
        if self.last:
            in_range &= ts < timestamp_literal(self.last + timedelta(days=1))
        return in_range


@dataclass(frozen=True)
class Period:
    """A scheme for bucketing timestamps into consecutively numbered periods.

    ``number`` maps a timestamp to its period index, and ``label`` maps that index to the date or
    timestamp used to report the period.
    """

    number: Callable[[ColumnOrName], Column]
    label: Callable[[Column], Column]


def fixed_period(duration: timedelta) -> Period:
    """Return fixed-duration periods, each labelled by its start timestamp."""
    return Period(
        number=lambda ts: floor_divide(epoch_micros(ts), to_micros(duration)),
        label=lambda index: timestamp_literal(EPOCH) + F.lit(duration) * index,
    )


def period_from_column(column: str, periods: Mapping[str, Period]) -> Period:
    """Select each row's period by the name in ``column``, for multi-frequency resampling."""
    return Period(
        number=lambda ts: lookup(
            column, {name: p.number(ts) for name, p in periods.items()}
        ),
        label=lambda index: lookup(
            column, {name: p.label(index) for name, p in periods.items()}
        ),
    )


def _day_period(n_days: int, origin: date) -> Period:
    """Return periods of ``n_days`` days, aligned to ``origin`` and labelled by their last day."""
    return Period(
        number=lambda ts: floor_divide(F.datediff(ts, F.lit(origin)), n_days),
        label=lambda index: F.date_add(
            F.lit(origin), ((index + 1) * n_days - 1).cast("int")
        ),
    )


def _month_period(n_months: int) -> Period:
    """Return periods of ``n_months`` months, aligned to January and labelled by their last day."""

    def get_index(ts: ColumnOrName) -> Column:
        return floor_divide((F.year(ts) - EPOCH.year) * 12 + F.month(ts) - 1, n_months)

    def get_label(index: Column) -> Column:
        return F.last_day(
            F.add_months(F.lit(EPOCH), ((index + 1) * n_months - 1).cast("int"))
        )

    return Period(get_index, get_label)


MINUTE = fixed_period(timedelta(minutes=1))
HOUR = fixed_period(timedelta(hours=1))
DAY = _day_period(1, EPOCH)
WEEK = _day_period(7, EPOCH - timedelta(days=EPOCH.weekday()))
MONTH = _month_period(1)
QUARTER = _month_period(3)
YEAR = _month_period(12)
