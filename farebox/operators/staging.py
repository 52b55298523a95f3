"""Staging: keep rows that name a vendor, rename and type raw columns."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.times import ntz_literal


def conform(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """One ``select`` that renames and types raw columns: ``{out_name: expression}``."""
    return df.select(*[expr.alias(name) for name, expr in columns.items()])


def require(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL."""
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def time_window(df: DataFrame, column: str, start: datetime | str, end: datetime | str) -> DataFrame:
    """Keep rows with ``start <= column < end`` (wall-clock, no zone)."""
    lo = ntz_literal(start)
    hi = ntz_literal(end)
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))
