"""Date and time column expressions.

Source data carries dates as zone-less text. Everything here parses into
``timestamp_ntz`` or ``date`` so results never depend on the session time
zone, and everything is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.common import as_column, regex_escape

# Accepted text layouts: 'yyyy-MM-dd HH:mm:ss' for timestamps, 'yyyy-MM-dd' for dates.
TIMESTAMP_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DATE_LAYOUT = r"^\d{4}-\d{2}-\d{2}\z"


def parse_timestamp(col) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text into ``timestamp_ntz``.

    Null, empty, other layouts and impossible calendar dates (2019-02-30)
    give null instead of failing the job: the layout is checked by a regular
    expression, the calendar by a non-raising cast.
    """
    c = as_column(col)
    return F.when(c.rlike(TIMESTAMP_LAYOUT), c.try_cast("timestamp_ntz"))


def parse_date_text(col) -> Column:
    """Parse 'yyyy-MM-dd' text into ``date``; anything else gives null."""
    c = as_column(col)
    return F.when(c.rlike(DATE_LAYOUT), c.try_cast("date"))


def parse_date_midnight(col) -> Column:
    """Parse 'yyyy-MM-dd' text into a midnight ``timestamp_ntz``."""
    return parse_date_text(col).cast("timestamp_ntz")


def floor_to_day(ts) -> Column:
    """Midnight of a timestamp's calendar day, still a ``timestamp_ntz``.

    Goes through ``date`` rather than ``date_trunc`` so the result keeps the
    zone-less type.
    """
    return as_column(ts).cast("date").cast("timestamp_ntz")


def parse_floor_day(col) -> Column:
    """Parse timestamp text and floor it to midnight (null when unreadable)."""
    return floor_to_day(parse_timestamp(col))


def year_range(col, year: int) -> Column:
    """``col`` lies in calendar ``year``, written as a range so Parquet can prune on it."""
    c = as_column(col)
    lo = F.lit(f"{year:04d}-01-01").cast("date")
    hi = F.lit(f"{year + 1:04d}-01-01").cast("date")
    return (c >= lo.cast("timestamp_ntz")) & (c < hi.cast("timestamp_ntz"))


def latest_timestamp_in_list(col, sep: str = ", ") -> Column:
    """Largest timestamp in a ``sep``-joined list, wherever it sits in the list.

    Unreadable tokens are skipped; a null or empty list gives null.  The list
    is reduced inside the row with higher-order functions, so there is no
    explode and no shuffle, however long the list.
    """
    tokens = F.split(as_column(col), regex_escape(sep))
    return F.array_max(F.transform(tokens, parse_timestamp))


def latest_date_in_list(col, sep: str = ", ") -> Column:
    """Calendar date of :func:`latest_timestamp_in_list`."""
    return F.to_date(latest_timestamp_in_list(col, sep))


def first_listed_year(col, sep: str = ",") -> Column:
    """Year given by the first token of a ``sep``-list (the first listed, not the smallest).

    The token is trimmed and must be exactly four digits; anything else
    (null, empty, 'None', the '20' of a split '20,20') gives null.
    """
    first = F.trim(F.get(F.split(as_column(col), regex_escape(sep)), 0))
    return F.when(first.rlike(r"^\d{4}\z"), first.cast("int"))


def listed_years(col, sep: str = ",") -> Column:
    """Distinct four-digit years of a ``sep``-list, as ``array<int>``."""
    tokens = F.split(as_column(col), regex_escape(sep))
    years = F.filter(tokens, lambda t: F.trim(t).rlike(r"^\d{4}\z"))
    return F.array_distinct(F.transform(years, lambda t: F.trim(t).cast("int")))


def years_since(year_col, as_of=None) -> Column:
    """``year(as_of) - year_col``; ``as_of`` defaults to the current date."""
    return (F.year(as_of_date(as_of)) - as_column(year_col)).cast("int")


def age_in_years(birth, as_of=None) -> Column:
    """Completed years between ``birth`` and ``as_of``.

    The year difference, less one while (month, day) of ``as_of`` comes before
    that of the birth date, so a 29 February birthday completes on 1 March in
    common years.  Births after ``as_of`` give negative ages.
    """
    b = as_column(birth)
    a = as_of_date(as_of)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - before_birthday.cast("int")).cast("int")


def as_of_date(as_of=None) -> Column:
    """A run date: ``None`` means the current date, else a date, ISO text or column."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)).cast("date")
