"""How a corpus's filters overlap: what each removes in every order they can run in.

Five filters look at each document: too few words (A), too repetitive (B), too many
capitals (C), symbols (D), and a text that an earlier document has too (E).  What an
order of filters removes depends only on which filters each document fails, so the
documents are counted once by that set, and all 120 orders are worked out from at
most 32 counts for each part of the corpus.

Only the last filter looks beyond one document.  A counting Bloom filter of the texts'
hashes clears most of them first: a text with a counter of its own is unique.  Only
texts that may repeat are shuffled in full and compared exactly.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.jobs_support import stored

FILTERS = "ABCDE"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Counters for each document, and how many a document is counted in.
COUNTERS_A_DOCUMENT, PLACES = 8, 3

#: Counters at most, one bit each once counted: 128 MB.  Larger tables keep right results, but more of their texts are shuffled.
MAX_COUNTERS = 1 << 30

#: Bits in a bitmap of Spark's bitmap functions.
BITMAP_BITS = 32768


def counter_places(text_hash: str, counters: int) -> Column:
    """The counters that a text's hash is counted in."""
    low = F.col(text_hash).bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned(text_hash, 32)
    return F.array(*[F.pmod(low + high * i, F.lit(counters)) for i in range(1, PLACES + 1)])


def shared_counters(hashes: DataFrame, text_hash: str, counters: int) -> np.ndarray:
    """Bits of the counters that were counted more than once, from sketches merged over all tasks."""
    counted = hashes.select(F.explode(F.array_distinct(counter_places(text_hash, counters))).alias("at")).groupBy("at").agg(F.count("*").alias("n"))
    bitmaps = counted.where("n > 1").groupBy(F.expr(f"at div {BITMAP_BITS}").alias("bitmap")).agg(F.bitmap_construct_agg(F.col("at") % BITMAP_BITS).alias("bits"))
    bits = np.zeros((-(-counters // BITMAP_BITS), BITMAP_BITS // 8), np.uint8)
    for row in bitmaps.toLocalIterator():
        bits[row["bitmap"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def may_repeat(docs: DataFrame, text_hash: str) -> Column:
    """Whether another row may have the same text; False is certain."""
    counters = 1 << min(MAX_COUNTERS.bit_length() - 1, max(15, (COUNTERS_A_DOCUMENT * docs.count() - 1).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(shared_counters(docs, text_hash, counters))

    @F.pandas_udf("boolean")
    def test(hashes: pd.Series) -> pd.Series:
        h = hashes.to_numpy(np.int64).view(np.uint64)
        low, high = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32)
        found = np.ones(len(h), bool)
        for i in range(1, PLACES + 1):
            at = (low + high * np.uint64(i)) % np.uint64(counters)
            found &= shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
        return pd.Series(found)

    return test(text_hash)


def own_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails, A lowest."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    fails = [
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        capitals * 100 > F.length(text) * 3,
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and ``mask``, the bits of the filters that each document fails.

    A missing text counts as empty.  A text fails E if a row with a smaller doc_id
    has the same; rows without a doc_id neither fail E nor make others fail.
    """
    texts = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    repeat = may_repeat(texts.select("text_hash"), "text_hash")
    marked = texts.withColumn("repeat", repeat).select("doc_id", "lang", "text_hash", own_failures(F.col("text")).alias("mask"), F.when(F.col("repeat"), F.col("text")).alias("text"))
    rows = stored(marked, "filter-failures")
    firsts = rows.where("text is not null").groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    firsts = firsts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lit(True).alias("first"))
    known = rows.select("doc_id", "lang", "text_hash", "mask", F.expr("text is not null and doc_id is not null").alias("repeat"))
    later = F.col("repeat") & F.col("first").isNull()
    return known.join(firsts, ["doc_id", "text_hash"], "left").select("doc_id", "lang", (F.col("mask") + F.when(later, 16).otherwise(0)).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each language.

    ``labels`` has doc_id, quality and toxic, for some documents.  Returns a row for
    each part (the language, empty if NULL), filter_order and step, with the documents
    kept after the step, removed by it, redundant (failing, but gone before), failing
    this filter only, good and toxic ones removed, and ``shapley``, what the filter
    removes over all orders together.  An empty table has no parts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    count = lambda c: F.count_if(c).alias(c)
    counts = failures(docs).join(marks, "doc_id", "left").groupBy(F.coalesce("lang", F.lit("")).alias("part"), "mask").agg(F.count("*").alias("n"), count("good"), count("toxic"))
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"), F.lit(bit[f]).alias("own"), F.lit(sum(bit[g] for g in order[:i])).alias("before"))
        for order in permutations(FILTERS) for i, f in enumerate(order)
    ]
    each = counts.select("*", F.inline(F.array(*steps)))
    passed, fails = F.expr("mask & before = 0"), F.expr("mask & own > 0")
    total = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast("long")
    table = each.groupBy("part", "filter_order", "step", "own").agg(
        total("n", F.expr("mask & (before | own) = 0")).alias("kept"),
        total("n", passed & fails).alias("removed"),
        total("n", ~passed & fails).alias("redundant"),
        total("n", F.expr("mask = own")).alias("unique_fails"),
        total("good", passed & fails).alias("good_lost"),
        total("toxic", passed & fails).alias("toxic_lost"),
    )
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")
