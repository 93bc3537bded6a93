"""The warehouse calendar and local timestamp arithmetic.

Source timestamps have no time zone. Nothing here depends on the session time zone, so daylight saving
transitions in that zone can't affect the results.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_add,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    greatest,
    least,
    lit,
    make_dt_interval,
    trunc,
    when,
)

from starwright.functions.columns import ColumnOrName, as_column
from starwright.model import rules

PARTITION_MONTH_BOUNDS = (date(2000, 1, 1), date(2099, 12, 1))


@dataclass(frozen=True)
class Calendar:
    """A contiguous, inclusive date range with date keys numbered from 1.

    A date key is therefore a date difference, and calendar membership is a range filter that can be pushed
    down to the scan. Neither requires a join.
    """

    first_day: date
    last_day: date

    @classmethod
    def around(cls, as_of: date, years_back: int = 1, years_ahead: int = 4) -> Calendar:
        def replace_year(year: int) -> date:
            return date(
                year, as_of.month, min(as_of.day, monthrange(year, as_of.month)[1])
            )

        return cls(
            replace_year(as_of.year - years_back),
            replace_year(as_of.year + years_ahead),
        )

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def covers(self, ts: ColumnOrName) -> Column:
        """Check whether the timestamp is within the calendar range. Returns null for a null timestamp."""
        ts = as_column(ts)
        return (ts >= timestamp_ntz_literal(self.first_day)) & (
            ts < timestamp_ntz_literal(self.last_day + timedelta(1))
        )

    def date_key(self, ts: ColumnOrName) -> Column:
        """Return the timestamp's date key, or null if it is outside the calendar range."""
        return when(self.covers(ts), datediff(ts, lit(self.first_day - timedelta(1))))

    def day(self, date_key: ColumnOrName = "date_key") -> Column:
        """Convert a date key back to a date."""
        return date_add(lit(self.first_day - timedelta(1)), date_key)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def floor_to_boundary(ts: ColumnOrName, boundaries: Sequence[datetime]) -> Column:
    """Binary search the ascending ``boundaries`` for the latest one at or before ``ts``, defaulting to the first."""
    if len(boundaries) == 1:
        return timestamp_ntz_literal(boundaries[0])
    mid = len(boundaries) // 2
    lower, upper = (
        floor_to_boundary(ts, half) for half in (boundaries[:mid], boundaries[mid:])
    )
    return when(
        as_column(ts) >= timestamp_ntz_literal(boundaries[mid]), upper
    ).otherwise(lower)


def month_start(ts: ColumnOrName) -> Column:
    """Truncate the timestamp to the first day of its month."""
    return trunc(ts, "month")


def partition_month(ts: ColumnOrName) -> Column:
    """Return the timestamp's month partition, clamped so that outliers can't create unbounded partitions."""
    min_month, max_month = PARTITION_MONTH_BOUNDS
    return least(greatest(month_start(ts), lit(min_month)), lit(max_month))


def quarter_start(ts: ColumnOrName) -> Column:
    """Truncate the timestamp to the first day of its quarter."""
    return trunc(ts, "quarter")


def week_number(day: ColumnOrName) -> Column:
    """Return the week of the year: 1 on 1 January, incremented each later Sunday. Unlike ISO weeks, it can reach 54."""
    days_since_first_week_start = dayofyear(day) + dayofweek(trunc(day, "year")) - 2
    return (floor(days_since_first_week_start / 7) + 1).cast("int")


def is_holiday(
    day: ColumnOrName, holidays: Sequence[tuple[int, int]] = rules.HOLIDAYS
) -> Column:
    """Check whether the date matches one of the annual (month, day) ``holidays``."""
    return (F.month(day) * 100 + dayofmonth(day)).isin(
        [month * 100 + day_of_month for month, day_of_month in holidays]
    )


def add_hours(ts: ColumnOrName, hours: ColumnOrName) -> Column:
    """Add ``hours`` to the timestamp in wall-clock time."""
    return as_column(ts) + make_dt_interval(hours=as_column(hours))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole hours from ``start`` to ``end``, truncated toward zero."""
    return _whole_units_between("HOUR", start, end).cast("int")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return _whole_units_between("MINUTE", start, end)


def _whole_units_between(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function(
        "div", as_column(end) - as_column(start), expr(f"INTERVAL 1 {unit}")
    )
