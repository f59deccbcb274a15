"""Common Log Format fields as native column expressions (no Python worker).

A line parses when, from its start, it reads::

    host ident user [date_time] "method endpoint protocol" status size

with single spaces between fields. ``date_time`` is letters, digits, ``_``, ``:`` or ``/``,
one white-space character and a signed four-digit offset; the protocol and the white
space before it may be missing; the status is three digits; the size is any run of
non-blank characters, and text after it is ignored. A request of one token, or of more
than three, does not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwood.functions.numeric import as_col

#: White space as Java's ``\s`` defines it, spelled out so other engines read the same class.
_WS = r"[ \t\n\x0B\f\r]"
_NON_WS = r"[^ \t\n\x0B\f\r]"

#: The access-log grammar; groups 1-9 are the nine fields below.
LOG_PATTERN = (
    rf"^({_NON_WS}+) ({_NON_WS}+) ({_NON_WS}+) \[([\w:/]+{_WS}[+\-]\d{{4}})\] "
    rf'"({_NON_WS}+) ({_NON_WS}+){_WS}*({_NON_WS}*)" (\d{{3}}) ({_NON_WS}+)'
)

#: Field names of the nine groups, in group order.
LOG_FIELDS = ("host", "client_identd", "user_id", "date_time", "method", "endpoint",
              "protocol", "response_code", "content_size")

_SEP = "\t\t"

#: Day, month name, year, time and numeric offset of the bracketed date field.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def dash_to_zero(c: Column | str) -> Column:
    """A response size of ``-`` becomes ``"0"``."""
    c = as_col(c)
    return F.when(c == "-", F.lit("0")).otherwise(c)


def capture_groups(line: Column | str, pattern: str = LOG_PATTERN, groups: int = len(LOG_FIELDS)) -> Column:
    """The pattern's groups as an array, or null when the line does not match.

    The groups are pulled out in one pass: the whole line is rewritten as the groups
    joined by two tabs, then split. No group can hold two tabs in a row (each is a run of
    non-blank characters, or the date with a single white-space character), so the split
    is exact. ``rlike`` guards lines that do not match.
    """
    line = as_col(line)
    joined = F.regexp_replace(line, f"(?s){pattern}.*", _SEP.join(f"${i}" for i in range(1, groups + 1)))
    return F.when(line.rlike(pattern), F.split(joined, _SEP, -1))


def fields_map(groups: Column, names: tuple[str, ...] = LOG_FIELDS) -> Column:
    """Map of field name to captured text from the group array; a size of ``-`` becomes ``"0"``."""
    pairs = []
    for i, name in enumerate(names):
        value = groups[i]
        if name == "content_size":
            value = dash_to_zero(value)
        pairs += [F.lit(name), value]
    return F.when(groups.isNotNull(), F.create_map(*pairs))


def capture_fields(line: Column | str, pattern: str = LOG_PATTERN,
                   names: tuple[str, ...] = LOG_FIELDS) -> Column:
    """Map of field name to captured text, or null when the line does not match."""
    return fields_map(capture_groups(line, pattern, len(names)), names)


def parse_log_time(c: Column | str) -> Column:
    """``05/Mar/2020:23:30:00 -0400`` as the instant 2020-03-06 03:30:00 UTC; null if not a real time."""
    return F.try_to_timestamp(as_col(c), F.lit(LOG_TIME_FORMAT))


def size_bytes(c: Column | str) -> Column:
    """A size as a 64-bit integer when it is a run of decimal digits that fits; else null."""
    c = as_col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def split_spaces(c: Column | str) -> Column:
    """Split at each single space, keeping empty tokens."""
    return F.split(as_col(c), " ", -1)
