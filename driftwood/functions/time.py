"""Time column expressions. Results are in the session time zone, which jobs pin to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwood.functions.numeric import as_col

#: A payment time: date, optional time with optional fraction, optional numeric zone suffix.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,9})?)?([+-]\d{2}(:?\d{2})?)?$"


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, milliseconds kept."""
    return F.timestamp_millis(as_col(c))


def format_timestamp(c: Column | str, style: str = "key") -> Column:
    """``key``: 14 digits to the second (``yyyyMMddHHmmss``); ``readable``: ``yyyy-MM-dd HH:mm:ss``."""
    pattern = {"key": "yyyyMMddHHmmss", "readable": "yyyy-MM-dd HH:mm:ss"}[style]
    return F.date_format(as_col(c), pattern)


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Hour, day of month, month and year as integers."""
    c = as_col(c)
    return {"hour": F.hour(c), "day": F.dayofmonth(c), "month": F.month(c), "year": F.year(c)}


def week_and_weekday(c: Column | str) -> dict[str, Column]:
    """Week of the year with weeks starting on Monday (days before the first Monday are week 0),
    and weekday 0 (Sunday) to 6 (Saturday)."""
    c = as_col(c)
    monday_based = (F.dayofweek(c) + 5) % 7
    week = F.floor((F.dayofyear(c) + 6 - monday_based) / 7).cast("int")
    return {"week": week, "weekday": (F.dayofweek(c) - 1).cast("int")}


def parse_timestamp(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd[ HH:mm:ss[.f]][±hh[:mm]]`` as a UTC instant; anything else is null.

    Without a zone the text is read in the session zone (UTC); a zone suffix is honoured.
    """
    c = as_col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp"))


def month_of(c: Column | str) -> Column:
    """Month number 1-12 of a date or timestamp."""
    return F.month(as_col(c))


def date_in_name(c: Column | str) -> Column:
    """The ``YYYY-MM-DD`` date written in a file name; null when there is none."""
    return F.regexp_extract(as_col(c), r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
