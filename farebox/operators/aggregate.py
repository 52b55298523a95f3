"""Aggregation helpers with SQL NULL semantics.

``sum`` ignores NULLs and gives NULL for an all-NULL group; means are taken
over non-NULL values only, computed as an exact sum divided by a count so the
result does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(c: str, alias: str) -> Column:
    """Sum over non-NULL values, NULL when all are NULL."""
    return F.sum(F.col(c)).alias(alias)


def mean(c: str, alias: str) -> Column:
    """Mean of non-NULL values as double, NULL when there are none."""
    return F.try_divide(F.sum(F.col(c)).cast("double"), F.count(F.col(c))).alias(alias)


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """``COUNT(*)`` of each table, one row per table, as one unioned plan."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), F.col("row_count")
        )
        out = part if out is None else out.unionByName(part)
    assert out is not None
    return out


def high_water_mark(df: DataFrame, column: str, alias: str = "high_water_mark") -> DataFrame:
    """One row with the largest value of ``column``; NULL when ``df`` is empty."""
    return df.agg(F.max(F.col(column)).alias(alias))
