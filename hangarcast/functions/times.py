"""Date and timestamp helpers. All expressions are independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    call_function,
    date_sub,
    expr,
    lit,
    make_dt_interval,
    rint,
    substring_index,
    trunc,
    unix_date,
    when,
)

# Patterns for yyyy-MM-dd and yyyy-MM-dd HH:mm:ss.SSS. Year 0000 is invalid.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"


def as_date(value: date | str) -> date:
    """Validate a date or ``YYYY-MM-DD`` string and return it as a date."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    error = ValueError(f"Expected a real date as YYYY-MM-DD, got {value!r}")
    if not isinstance(value, str) or not re.fullmatch(_DATE_PATTERN, value):
        raise error
    try:
        return date.fromisoformat(value)
    except ValueError:
        raise error from None


def date_literal(day: date) -> Column:
    """Build a date literal. ``lit`` fails on years before 1000, which faulty clocks can report."""
    return expr(f"DATE '{day.isoformat()}'")


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its end on {self.last}"
            )

    def covers(self, day: Column) -> Column:
        """Check whether ``day`` is in the range, in a form that supports predicate pushdown."""
        start_filter = day >= date_literal(self.first) if self.first else lit(True)
        return (
            start_filter & (day <= date_literal(self.last))
            if self.last
            else start_filter
        )

    def from_month_start(self) -> DateRange:
        """Return the range extended to the start of its first month, for partition pruning."""
        return DateRange(self.first and self.first.replace(day=1), self.last)


ALL_DATES = DateRange()


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss.SSS`` timestamp, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def day_text(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return day.cast("string")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(day_text(day), "-", 2)


def date_sequence_ending_at(day: Column, length: int) -> Column:
    """Return an array of ``length`` consecutive dates ending on ``day``."""
    if length < 1:
        raise ValueError(f"A span must hold at least one day, got {length}")
    return array(*(date_sub(day, offset) for offset in reversed(range(length))))


def minutes(count: int) -> Column:
    """Return a day-time interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def count_intervals_between(
    start_ts: Column, end_ts: Column, step_minutes: int
) -> Column:
    """Count the whole intervals of ``step_minutes`` between two timestamps."""
    return call_function("div", end_ts - start_ts, minutes(step_minutes))


def clock_micros(ts: Column) -> Column:
    """Convert a timestamp to whole microseconds since the epoch, as a double."""
    seconds = (ts - lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(18,6)")
    return rint(seconds.cast("double") * 1e6)


def trailing_days_window(start: int, end: int) -> WindowSpec:
    """Return a per-aircraft window of ``start`` to ``end`` calendar days from the current row.

    Use on tables with one row per aircraft-day, where the number of days bounds the partition size.
    """
    return (
        Window.partitionBy("aircraft_id")
        .orderBy(unix_date("day"))
        .rangeBetween(start, end)
    )
