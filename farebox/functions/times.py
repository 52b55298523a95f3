"""Wall-clock time helpers.

All trip times are local wall-clock values with no zone, held as
``timestamp_ntz``.  Every expression here avoids the session time zone, so a
daylight-saving gap can never shift a value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted timestamp text: date, a space or T, time with hour 0-23, optional fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d+)?$"

# What is trimmed from around a value.
WHITE_SPACE = " \t\n\r\v\f"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: datetime | str) -> Column:
    """A wall-clock ``timestamp_ntz`` literal.

    The value goes through text, never through a zoned timestamp, so neither
    the session nor the machine time zone can shift it.
    """
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast(T.TimestampNTZType())


def ns_to_timestamp(c: str | Column) -> Column:
    """Epoch nanoseconds to the wall-clock timestamp, floored to the microsecond.

    Exact 64-bit integer arithmetic: ``(ns - pmod(ns, 1000)) div 1000`` is the
    floor in microseconds, where a double division gets many sub-second values
    wrong.
    """
    if isinstance(c, str):
        ns = f"`{c}`"
        micros = F.expr(f"({ns} - pmod({ns}, 1000L)) div 1000L")
    else:
        # A computed column has no name to use in an expression string; the
        # multiple of 1000 divides exactly as a decimal.
        floored = (c - F.pmod(c, F.lit(1000))).cast(T.DecimalType(20, 0))
        micros = (floored / F.lit(1000)).cast(T.LongType())
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def valid_timestamp_text(c: str | Column) -> Column:
    """True when trimmed text has the accepted layout and names a real instant."""
    return parse_timestamp_text(c).isNotNull()


def parse_timestamp_text(c: str | Column) -> Column:
    """Parse trip-time text, or NULL when it is not a valid wall-clock timestamp.

    After trimming, the text must be ``YYYY-MM-DD``, a space or ``T``,
    ``HH:MM:SS`` with hour 0-23 and an optional fraction; impossible dates such
    as February 30 give NULL.  The fraction is kept to the microsecond.
    """
    text = F.trim(_col(c), F.lit(WHITE_SPACE))
    parsed = F.regexp_replace(text, "T", " ").try_cast(T.TimestampNTZType())
    return F.when(text.rlike(TIMESTAMP_TEXT), parsed)


def to_wall_clock(c: str | Column, stored: T.DataType) -> Column:
    """A trip time as a wall-clock timestamp, whichever way its file stores it.

    Text is parsed (NULL if not valid), whole numbers are nanoseconds since
    1970-01-01 00:00, and timestamps are kept.
    """
    if isinstance(stored, T.StringType):
        return parse_timestamp_text(c)
    if isinstance(stored, (T.LongType, T.IntegerType)):
        return ns_to_timestamp(c)
    return _col(c).cast(T.TimestampNTZType())


def month_date(c: str | Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_start(c: str | Column) -> Column:
    """Midnight on the first day of the timestamp's month, as ``timestamp_ntz``."""
    return month_date(c).cast(T.TimestampNTZType())


def minute_index(c: str | Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the timestamp truncated to the minute."""
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast(T.DateType())).cast(T.LongType())
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from start to end: 10:00:59 to 10:01:00 is 1.

    Negative when end precedes start and NULL when either is NULL.
    """
    return (minute_index(end) - minute_index(start)).cast(T.LongType())
