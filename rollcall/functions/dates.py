"""Column expressions for dates, report months and reporting windows.

Each function here has a driver-side twin on ``rollcall.specs.Period``; the
column forms let one job evaluate many run dates at once (for example, every
``activity_date`` in a table, or twelve months of a backfill).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.specs import DEFAULT_CUTOFF_DAY


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_lit(d: _dt.date | str) -> Column:
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def to_calendar_date(c: str | Column) -> Column:
    """The calendar date of a timestamp, by its stored wall-clock time.

    Timestamps without a time zone carry no shift, and ``to_date`` on a string
    keeps the written date even when it has an offset.  Null stays null.
    """
    return F.to_date(_col(c))


def report_month(as_of: str | Column) -> Column:
    """First day of the calendar month before ``as_of``."""
    return F.add_months(F.trunc(_col(as_of), "MM"), -1)


def window_lo(as_of: str | Column) -> Column:
    return report_month(as_of)


def window_hi(as_of: str | Column, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> Column:
    """Day ``cutoff_day`` of ``as_of``'s own month, whatever the day of ``as_of``."""
    return F.date_add(F.trunc(_col(as_of), "MM"), cutoff_day - 1)


def header_label(month: str | Column) -> Column:
    """``Oct-2026``: English month abbreviation, hyphen, four-digit year."""
    return F.date_format(_col(month), "MMM-yyyy")


def output_label(month: str | Column) -> Column:
    """``2026-10``: four-digit year, hyphen, two-digit month."""
    return F.date_format(_col(month), "yyyy-MM")


def in_window(c: str | Column, lo: _dt.date | Column, hi: _dt.date | Column) -> Column:
    """True when the calendar date of ``c`` lies in ``[lo, hi]``; null dates give false."""
    lo_c = lo if isinstance(lo, Column) else date_lit(lo)
    hi_c = hi if isinstance(hi, Column) else date_lit(hi)
    d = to_calendar_date(c)
    return F.coalesce(d.between(lo_c, hi_c), F.lit(False))


def within(c: str | Column, lo: _dt.date, hi: _dt.date) -> Column:
    """``in_window`` for filters: null dates give null, so Spark can push the range to the scan."""
    return to_calendar_date(c).between(date_lit(lo), date_lit(hi))


def in_window_sql(expr: str, lo: _dt.date, hi: _dt.date) -> str:
    """SQL text of ``in_window`` for a SQL expression and fixed bounds."""
    return f"coalesce(to_date({expr}) BETWEEN DATE'{lo.isoformat()}' AND DATE'{hi.isoformat()}', false)"


def report_months_of(c: str | Column, cutoff_day: int = DEFAULT_CUTOFF_DAY) -> Column:
    """Every report month whose window contains the calendar date of ``c``.

    A date always falls in the window of its own month's report; when its day
    is at most ``cutoff_day`` it also falls in the previous month's.  The
    result has one or two months, or is empty for a null date.
    """
    d = to_calendar_date(c)
    own = F.trunc(d, "MM")
    return F.when(d.isNull(), F.array().cast("array<date>")).otherwise(
        F.when(
            F.dayofmonth(d) <= cutoff_day,
            F.array(own, F.add_months(own, -1)),
        ).otherwise(F.array(own))
    )
