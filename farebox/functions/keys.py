"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import NULL_KEY_TEXT


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values as text, joined by ``-``.

    A NULL part is written as a fixed marker, so NULLs never collapse the key
    (``concat_ws`` alone would skip them).  Timestamps print as
    ``YYYY-MM-DD HH:MM:SS`` plus the fraction without trailing zeros.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast(T.StringType()), F.lit(NULL_KEY_TEXT))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
