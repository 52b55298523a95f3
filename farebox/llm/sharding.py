"""Even and stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized table.
Shards take turns claiming their next free slot until the table is full, so each
holds nearly the same number of slots, and removing a shard moves few others.  A
row's key hashes to a slot, which names its shard: one lookup per row, however
many shards there are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of each slot.  ``slots`` must be prime and at least the shard count."""
    if not shards or len(set(shards)) < len(shards) or slots < len(shards) or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("needs distinct shard names and a prime number of slots, at least one for each shard")
    seeds = [hashlib.sha256(s.encode()).digest() for s in shards]
    at = [int.from_bytes(d[:8]) % slots for d in seeds]
    step = [int.from_bytes(d[8:16]) % (slots - 1) + 1 if slots > 2 else 1 for d in seeds]
    table, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                break
    return table


def place(df: DataFrame, keys: list[str], shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns slot and shard, which replace columns of those names.

    Rows with equal keys share a shard; NULL keys count as equal.  The broadcast
    table has ``slots`` rows, whatever the size of ``df``.
    """
    spark = df.sparkSession
    table = slot_table(shards, slots)
    lookup = spark.createDataFrame([(i, shards[k]) for i, k in enumerate(table)], "slot int, shard string")
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    return df.withColumn("slot", slot).drop("shard").join(F.broadcast(lookup), "slot")
