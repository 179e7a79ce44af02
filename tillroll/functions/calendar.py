"""Calendar labels and week rules used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the day-of-month-mod-7 rule used by the retail weekday report: remainder -> name.
DAY_MOD_7_NAMES = {
    1: "Monday",
    2: "Tuesday",
    3: "Wednesday",
    4: "Thursday",
    5: "Friday",
    6: "Saturday",
    0: "Sunday",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(c: Column | str) -> Column:
    """Full English month name, unpadded (``'March'``)."""
    return F.date_format(_col(c), "MMMM")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name (``'Monday'``)."""
    return F.date_format(_col(c), "EEEE")


def month_end(c: Column | str) -> Column:
    """Last day of the date's calendar month."""
    return F.last_day(_col(c))


def day_of_month_week(c: Column | str) -> Column:
    """Week number from the day of month d: ``floor((d + 1) / 7) + 1`` (days 1-5 are week 1)."""
    d = F.dayofmonth(_col(c))
    return (F.floor((d + 1) / 7) + 1).cast("int")


def day_mod_7_label(c: Column | str) -> Column:
    """Weekday label chosen by day of month mod 7 (not the calendar weekday)."""
    rem = F.dayofmonth(_col(c)) % 7
    expr = None
    for key, name in DAY_MOD_7_NAMES.items():
        expr = F.when(rem == key, name) if expr is None else expr.when(rem == key, name)
    return expr


def short_day_first_date(c: Column | str) -> Column:
    """A ``d/m/yy`` text (``'6/4/20'``) as a date in 2000-2099; NULL if unreadable."""
    return F.try_to_date(F.trim(_col(c)), "d/M/yy")
