"""Date arithmetic with calendar semantics: integer feed dates, completed months and years,
and calendar intervals split into year, month and day parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_to_date(raw: Column, strict: bool = True) -> Column:
    """A ``YYYYMMDD`` integer as a date.

    NULL, 0 and values whose decimal text is not 8 characters long give NULL. An 8-digit
    value that is not a calendar day fails the job when ``strict`` (whatever the session's
    ANSI setting), otherwise it gives NULL. The parts are taken arithmetically, which is
    much cheaper than formatting each value as text and parsing it back.
    """
    eight_chars = raw.between(10_000_000, 99_999_999) | raw.between(-9_999_999, -1_000_000)
    year = F.call_function("div", raw, F.lit(10_000))
    month = F.call_function("div", raw, F.lit(100)) % 100
    day = raw % 100
    month_ok = month.between(1, 12) & (day >= 1)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    valid = F.when(month_ok, day <= days_in_month).otherwise(False)
    if strict:
        bad = F.raise_error(F.concat(F.lit("impossible YYYYMMDD date: "), raw.cast("string")))
        return F.when(eight_chars, F.when(valid, F.make_date(year, month, day)).otherwise(bad))
    return F.when(eight_chars & valid, F.make_date(year, month, day))


def _ordered_months(earlier: Column, later: Column) -> Column:
    months = (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    return months - F.when(F.dayofmonth(later) < F.dayofmonth(earlier), 1).otherwise(0)


def completed_months(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end``; a month is complete once the same
    day of month is reached (31 Jan -> 28 Feb is 0). Negative when ``end`` is earlier."""
    return F.when(end >= start, _ordered_months(start, end)).otherwise(-_ordered_months(end, start))


def completed_years(start: Column, end: Column) -> Column:
    """Whole calendar years from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", completed_months(start, end), F.lit(12)).cast("int")


def _ordered_interval(earlier: Column, later: Column) -> tuple[Column, Column, Column]:
    months = _ordered_months(earlier, later)
    day_gap = F.dayofmonth(later) - F.dayofmonth(earlier)
    # A negative day difference borrows the length of the earlier date's month.
    days = F.when(day_gap < 0, day_gap + F.dayofmonth(F.last_day(earlier))).otherwise(day_gap)
    return F.call_function("div", months, F.lit(12)), months % 12, days


def calendar_interval(start: Column, end: Column) -> tuple[Column, Column, Column]:
    """(years, months 0-11, days) of the calendar interval from ``start`` to ``end``.

    Later-minus-earlier is computed on the ordered pair and negated when ``end`` precedes
    ``start``; each part is an ``int`` column.
    """
    fwd = _ordered_interval(start, end)
    back = _ordered_interval(end, start)
    ahead = end >= start
    return tuple(F.when(ahead, f).otherwise(-b).cast("int") for f, b in zip(fwd, back, strict=True))


def instant(value: dt.datetime) -> Column:
    """A Python instant as a ``timestamp_ntz`` literal (wall-clock, no zone shift)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(value: dt.datetime) -> Column:
    """The calendar day of a Python instant as a ``date`` literal."""
    return F.lit(value.date().isoformat()).cast("date")
