"""Keyed deduplication: keep the first row of each key group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Up to so many hashes of repeated keys, of 8 bytes each, are sent to every executor.
FEW_KEYS = 5_000_000


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``keys`` group (NULL keys form a group of their own).

    Rows are ordered by ``order_by`` ascending with NULLs last, then by the
    ``tiebreak`` columns (by default every other column, in schema order), also
    ascending with NULLs last, so the survivor does not depend on partitioning.

    ``row_number() = 1`` right after the window lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so even a very hot key sends at
    most one row per map task across the network.
    """
    if tiebreak is None:
        used = set(keys) | set(order_by)
        tiebreak = [c for c in df.columns if c not in used]
    ordering: list[Column] = [F.col(c).asc_nulls_last() for c in [*order_by, *tiebreak]]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*ordering)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def keep_first_in_place(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], tiebreak: Sequence[str] | None = None) -> DataFrame:
    """``keep_first`` for rows that seldom share a key: only those that do are moved.

    Of every row just a hash of its key is shuffled, at once, to find the keys that
    repeat.  ``df`` is read several times, so it should be stored or persisted.  With more
    than ``FEW_KEYS`` repeated keys all rows are moved, as ``keep_first`` does.
    """
    hashed = df.withColumn("__key", F.xxhash64(*keys))
    repeated = hashed.groupBy("__key").count().where("count > 1").select("__key").limit(FEW_KEYS + 1).toArrow()
    if not repeated.num_rows:
        return df
    if repeated.num_rows > FEW_KEYS:
        return keep_first(df, keys, order_by, tiebreak)
    few = F.broadcast(df.sparkSession.createDataFrame(repeated))
    alone, shared = (hashed.join(few, "__key", how).drop("__key") for how in ("left_anti", "left_semi"))
    return alone.unionByName(keep_first(shared, keys, order_by, tiebreak))
