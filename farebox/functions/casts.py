"""Strict and lenient numeric casts.

Strict casts rely on ANSI mode (the Spark 4 default): a value that does not fit
fails the query.  Lenient casts give NULL instead, for codes that a loader may
have written as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import MONEY

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_LONG_MIN = -(2**63)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column) -> Column:
    """Cast to int; under ANSI mode an out-of-range value fails the job."""
    return _col(c).cast(T.IntegerType())


def _is_whole(c: Column, lo: float, hi: float) -> Column:
    # The range test comes first and ``x % 1`` is NaN for NaN and infinities,
    # so no value reaches the cast unless it fits.
    return (c >= F.lit(lo)) & (c <= F.lit(hi)) & (c % 1 == 0)


def whole_int_or_null(c: str | Column) -> Column:
    """Integer value of a number, or NULL when it is not a whole number in int range."""
    c = _col(c)
    return F.when(_is_whole(c, _INT_MIN, _INT_MAX), c.cast(T.IntegerType()))


def whole_long_or_null(c: str | Column) -> Column:
    """Like :func:`whole_int_or_null` for bigint (doubles beyond 2**63 give NULL)."""
    c = _col(c)
    # 2**63 is a double but not a long, so the upper bound is exclusive.
    ok = (c >= F.lit(float(_LONG_MIN))) & (c < F.lit(float(2**63))) & (c % 1 == 0)
    return F.when(ok, c.cast(T.LongType()))


def money(c: str | Column) -> Column:
    """Round a double charge to three decimals as ``decimal(18,3)``."""
    return _col(c).cast(MONEY)
