"""Date parsing and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first feed dates: one or two digit day and month, four digit year.
DAY_FIRST_PATTERN = r"^\d{1,2}-\d{1,2}-\d{4}$"


def parse_day_first(col: Column | str) -> Column:
    """Parse ``d-m-yyyy`` text to a date; anything else, or an impossible date, is null.

    ``06-01-2024`` is 6 January.  ISO text, slashes, padded text and
    ``31-02-2024`` give null.  One anchored pattern check fixes the shape (the
    date pattern alone would accept longer years); the strict ``d-M-yyyy``
    parser then rejects impossible calendar dates.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "d-M-yyyy"))


def time_id(date_col: Column | str) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_time_id(col: Column | str) -> Column:
    """Date of a ``yyyyMMdd`` integer key (null when it is not a calendar date)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), "yyyyMMdd")


def weekday_name(date_col: Column | str) -> Column:
    """Full English weekday name, Monday ... Sunday."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "EEEE")


def weekday_index(date_col: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(F.col(date_col) if isinstance(date_col, str) else date_col) + 1
