"""Exact Jaccard join of texts on their word shingles, and the groups it links.

Two sets with a Jaccard similarity of at least 0.8 share a token among the first
fifth of each, whatever order all tokens are put in.  So a pair is a candidate only
if it passes this prefix test under several different orders, and only candidates
are verified.  The first order is by hash and removes single documents: with a
prefix half as long again, a similar pair shares a third of it, so a document that
shares less with all others together has no partner.  The later orders put the most
frequent tokens last, so common passages seldom make candidates.

Texts with equal sets count as one.  In a group of near copies every member is first
compared with the set whose tokens are the most frequent, as a rule the text that the
others were made from.  All pairs are only formed between sets that are still apart
after that.  There each set brings a parity bitmap of its tokens: two bitmaps differ in
no more bits than the sets do in tokens, so members that have drifted too far from each
other are told apart without a look at their tokens.  Two sets that share many prefix
tokens meet at the first of each run of them, not at every one.  No link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.jobs_support import map_texts, stored
from farebox.llm.sharing import shared_keys
from farebox.llm.text_arrays import Texts, fold, mix, run_hashes, signed, words

SHINGLE_WORDS = 5
#: Sets link when 100 times their common tokens reach this share of all their tokens.
PERCENT = 80
#: How many of the most frequent tokens later orders put last: 0.8 MB of hashes.  The
#: number only changes how many candidates there are, never the result.
FREQUENT_TOKENS = 100_000
ORDERS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: How many prefix tokens before the one at hand tell whether two sets have met already.
#: The number only changes how often a pair is formed, never the result.
LOOK_BACK = 4
#: 64-bit columns that hold a set's parity bitmap.
BITMAP = ("bits_0", "bits_1", "bits_2", "bits_3")


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every row's distinct shingle hashes, sorted by row and hash, and where each row's begin.

    A row with fewer words than a shingle has has its whole word sequence as one.
    """
    found = words(texts, lower=True)
    row, counts = found.rows(), found.counts()
    hashes = run_hashes(found.hashes, SHINGLE_WORDS)
    inside = row[: len(hashes)] == row[SHINGLE_WORDS - 1 :][: len(hashes)]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    hashes = np.concatenate([hashes[inside], fold(found.hashes, found.first[short], found.first[short + 1])])
    row = np.concatenate([row[: len(inside)][inside], short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def spare(n):
    """How many tokens of a set of ``n`` a similar set may lack."""
    return n - -(-PERCENT * n // 100)


def prefixes(tokens: np.ndarray, first: np.ndarray, seed: int, frequent: tuple[np.ndarray, np.ndarray] | None = None, common: np.ndarray | int = 1) -> np.ndarray:
    """Positions of each row's prefix when tokens are ordered by frequency and a seeded hash.

    ``frequent`` has sorted tokens and the power of two of each one's count; the others
    come before them.

    Similar sets have at least ``common`` tokens in both their prefixes.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    rank = mix(tokens ^ np.uint64(seed)) >> np.uint64(6)
    if frequent is not None and len(frequent[0]):
        known, power = frequent
        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
        rank |= np.where(known[at] == tokens, power[at], np.uint64(0)) << np.uint64(58)
    order = np.lexsort((rank, row))
    keep = spare(np.diff(first)) + common
    return order[np.arange(len(order)) - first[row] < keep[row]]


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and a hash of the whole set, NULL for texts without words."""

    def summarise(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        tokens, first = shingles(texts)
        n = np.diff(first)
        whole = fold(tokens, first[:-1], first[1:]).view(np.int64)
        return {"doc_id": rows[0], "n_shingles": pa.array(n), "set": pa.array(whole, mask=n == 0)}

    return map_texts(docs, "text", ["doc_id"], summarise, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set long")


def candidate_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """set, n and tokens of one text for each distinct set that shares a prefix token with another."""

    def first_order(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, first = shingles(texts)
        at = prefixes(tokens, first, 0, common=spare(np.diff(first)) // 2 + 1)
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        return tokens[at], row[at], np.ones(len(at), bool)

    expected = sets.agg(F.sum("n_shingles")).first()[0] or 0
    sharing = shared_keys(docs, first_order, expected * 3 // 10)
    # The partner may be smaller, and then it is the smaller set's share that counts.
    smallest = F.ceil(F.col("n") * PERCENT / 100)
    enough = F.floor((smallest - F.ceil(smallest * PERCENT / 100)) / 2) + 1
    chosen = sets.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    chosen = chosen.join(sharing, "doc_id").where(F.col("shared") >= enough).select("set", "doc_id")
    texts = docs.select("doc_id", "text").join(chosen, "doc_id")

    def tokens_of(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        tokens, first = shingles(texts)
        whole = fold(tokens, first[:-1], first[1:]).view(np.int64)
        own = pa.ListArray.from_arrays(pa.array(first, pa.int32()), signed(tokens))
        # Where several rows have one doc_id, only those with the set that was meant stay.
        mine = pa.array(whole == rows[0].to_numpy())
        return {"set": rows[0].filter(mine), "n": pa.array(np.diff(first)).filter(mine), "tokens": own.filter(mine)}

    return map_texts(texts, "text", ["set"], tokens_of, "set long, n long, tokens array<long>").dropDuplicates(["set"])


def parity_bitmaps(tokens: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row and bit, whether an odd number of its tokens fall on that bit."""
    width = 64 * len(BITMAP)
    bit = (mix(tokens) % np.uint64(width)).astype(np.int64)
    odd = np.bincount(row * width + bit, minlength=rows * width) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(rows, len(BITMAP))


def with_prefixes(sets: DataFrame) -> DataFrame:
    """set, n, how rare its tokens are, its bitmap, and its prefix under every later order, first token first."""
    counted = sets.select(F.explode("tokens").alias("token")).groupBy("token").count().where("count > 2")
    frequent = counted.orderBy(F.desc("count"), "token").limit(FREQUENT_TOKENS).select("token", F.log2("count").cast("long").alias("power")).toArrow()
    token, power = (frequent[c].to_numpy().view(np.uint64) for c in ("token", "power"))
    by_token = np.argsort(token)
    shared = sets.sparkSession.sparkContext.broadcast((token[by_token], power[by_token]))

    def order(batches):
        for batch in batches:
            tokens = batch.column(2)
            first = tokens.offsets.to_numpy().astype(np.int64)
            values = tokens.values.to_numpy().view(np.uint64)[first[0] : first[-1]]
            first = first - first[0]
            row = np.repeat(np.arange(len(batch)), np.diff(first))
            known, power = shared.value
            at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
            powers = np.where(known[at] == values, power[at], np.uint64(0)) if len(known) else np.zeros(len(values))
            rarity = -np.bincount(row, powers, len(batch)) / np.maximum(np.diff(first), 1)
            out = {"set": batch.column(0), "n": batch.column(1), "rarity": pa.array(rarity)}
            out |= zip(BITMAP, map(pa.array, parity_bitmaps(values, row, len(batch)).T.copy()))
            for name, seed in zip(("one", "two"), ORDERS):
                at = prefixes(values, first, seed, shared.value)
                out[name] = pa.ListArray.from_arrays(pa.array(np.searchsorted(np.sort(at), first), pa.int32()), signed(values[at]))
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    bits = ", ".join(f"{b} long" for b in BITMAP)
    return sets.mapInArrow(order, f"set long, n long, rarity double, {bits}, one array<long>, two array<long>")


def in_second_order(pairs: DataFrame, ordered: DataFrame) -> DataFrame:
    """The pairs (a, b) that share a prefix token under the second order too."""
    side = lambda name: ordered.select(F.col("set").alias(name), F.col("two").alias(f"two_{name}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").where(F.arrays_overlap("two_a", "two_b")).select("a", "b")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough."""
    side = lambda name: sets.select(F.col("set").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def may_link(a: str, b: str) -> F.Column:
    """Whether sizes and bitmaps of two structs leave room for enough common tokens."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differ = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in BITMAP), F.lit(0))
    return (100 * n >= PERCENT * m) & (100 * m >= PERCENT * n) & ((100 + PERCENT) * (n + m - differ) >= 2 * PERCENT * (n + m))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, n_shingles and component_id, the smallest doc_id its links reach.

    Texts without words are linked with nothing.  Rows without a doc_id link with
    nothing but equal sets, and repeated rows are returned as often as they stand.
    """
    sets = stored(shingle_sets(docs), "shingle-sets")
    full = stored(candidate_sets(docs, sets), "candidate-sets")
    ordered = stored(with_prefixes(full), "prefixes")
    described = F.struct("rarity", "set", "n", *BITMAP)
    holders = ordered.select(described.alias("a"), F.explode("one").alias("token"))
    hubs = holders.groupBy("token").agg(F.min("a").alias("b"), F.count("*").alias("holders")).where("holders > 1")
    near_hub = holders.join(hubs, "token").where((F.col("a.set") != F.col("b.set")) & may_link("a", "b"))
    near_hub = near_hub.select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
    links = stored(verified(in_second_order(near_hub, ordered), full), "hub-links")
    roots = components(links)

    grouped = ordered.join(roots, ordered["set"] == roots["node"], "left").withColumn("root", F.coalesce("root", "set"))
    held = grouped.select(F.struct("n", "set", "root", *BITMAP).alias("a"), "one", F.posexplode("one").alias("place", "token"))
    before = F.slice("one", F.greatest(F.col("place") - LOOK_BACK, F.lit(0)) + 1, F.least("place", F.lit(LOOK_BACK)))
    held = held.select("a", "place", "token", before.alias("before"))
    apart = held.groupBy("token").agg(F.min("a.root").alias("low"), F.max("a.root").alias("high")).where("low < high").select("token")
    held = held.join(apart, "token")
    # Of a similar pair, the smaller set has a common token in its first ninth already.
    early = F.col("place") <= F.floor(F.col("a.n") * (100 - PERCENT) / (100 + PERCENT))
    smaller = held.where(early).select("token", F.col("a").alias("b"), F.col("before").alias("before_b"))
    in_order = (F.col("b.n") < F.col("a.n")) | ((F.col("b.n") == F.col("a.n")) & (F.col("b.set") < F.col("a.set")))
    # A common token before this one comes before it in both sets, so the pair is formed there.
    first_meeting = ~F.arrays_overlap("before", "before_b")
    pairs = held.join(smaller, "token").where(in_order & (F.col("a.root") != F.col("b.root")) & may_link("a", "b") & first_meeting)
    passed = in_second_order(pairs.select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct(), ordered)
    more = stored(verified(passed, full), "late-links")
    if more.take(1):
        roots = components(links.union(more))
    members = sets.join(roots, sets["set"] == roots["node"], "left").withColumn("root", F.coalesce("root", "set"))
    smallest = members.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
