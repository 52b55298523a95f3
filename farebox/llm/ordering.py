"""Number the rows of large groups in order, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.jobs_support import stored

#: monotonically_increasing_id() holds the partition above these bits and the row below.
ROW_BITS = 33


def numbered(df: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """``df`` with ``place``, a row's number from 0 in its group, and ``places``, the group's size.

    Rows are dealt by ranges of group and order, so a group that holds most rows
    spreads over many tasks.  Each range numbers its own rows; adding up the sizes of
    the ranges before it needs one row for each range and group.  Ties in ``order``
    are numbered in any order.  The columns place, places, part and row must be free.
    """
    ranged = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    here = F.monotonically_increasing_id()
    rows = stored(ranged.select("*", F.shiftright(here, ROW_BITS).alias("part"), here.bitwiseAND((1 << ROW_BITS) - 1).alias("row")), label)
    runs = rows.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = runs.select(group, "part", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("places"))
    return rows.join(shifts, [group, "part"]).select(*df.columns, (F.col("row") + F.col("shift")).alias("place"), "places")
