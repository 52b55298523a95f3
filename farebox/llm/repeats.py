"""Removal of passages that stand earlier in the corpus already.

A passage counts from 20 words.  Any such passage holds a whole block of 10 words at
a word number divisible by 10, so those blocks are the anchors: each text's
non-overlapping blocks are indexed and every text's rolling 10-word windows probe
them.  Texts without a hit hold no repeat.  In the others each hit is extended: all
20-word windows are compared exactly, and each one that also stands earlier covers
its words.  Covered words join up to the maximal repeats.

Earlier means a smaller doc_id, or the same text nearer its start.  Windows are
judged on the input, not on what is left of it.  Texts of equal words are one
text here: the first stays, and the others go whole if they have 20 words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.jobs_support import map_texts, stored
from farebox.llm.sharing import packed_runs, read, shared_keys
from farebox.llm.text_arrays import Texts, fold, run_hashes, words

WINDOW_WORDS = 20
BLOCK_WORDS = 10
WINDOWS_A_BUCKET = 1_000_000


def windows(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word number of every run of ``length`` words within one text."""
    found = words(texts)
    row = found.rows()
    hashes = run_hashes(found.hashes, length)
    inside = np.flatnonzero(row[: len(hashes)] == row[length - 1 :][: len(hashes)])
    row = row[inside]
    return hashes[inside], row, inside - found.first[row]


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, row, start = windows(texts, BLOCK_WORDS)
    return hashes, row, start % BLOCK_WORDS == 0


def joined_words(text: bytes) -> str:
    return hashlib.sha256(b" ".join(text.split())).hexdigest()


def word_sequences(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, a hash of the word sequence, and the digest of all words joined by a space."""

    def summarise(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        found = words(texts)
        whole = fold(found.hashes, found.first[:-1], found.first[1:]).view(np.int64)
        own = texts.data.tobytes()
        digests = [joined_words(own[a:b]) for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
        return {"doc_id": rows[0], "n_words": pa.array(found.counts()), "sequence": pa.array(whole), "sha256": pa.array(digests)}

    return map_texts(docs, "text", ["doc_id"], summarise, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, sequence long, sha256 string")


def repeated_windows(texts: DataFrame, n_words: int) -> DataFrame:
    """doc_id and the packed word numbers of its windows that also start earlier."""
    buckets = max(1, -(-n_words // WINDOWS_A_BUCKET))

    def send(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        hashes, row, start = windows(texts, WINDOW_WORDS)
        doc = rows[0].to_numpy()[row] if len(row) else np.zeros(0, np.int64)
        # Of a slice's equal windows only the earliest is sent; the others surely repeat it.
        order = np.lexsort((start, doc, hashes))
        hashes, doc, start = hashes[order], doc[order], start[order]
        first = np.ones(len(order), bool)
        first[1:] = hashes[1:] != hashes[:-1]
        later = ~first & ~((doc == np.roll(doc, 1)) & (start == np.roll(start, 1)))
        bucket = np.where(later, doc % buckets, (hashes % np.uint64(buckets)).astype(np.int64))
        kept = np.flatnonzero(first | later)
        kept = kept[np.lexsort((start[kept], doc[kept], later[kept], bucket[kept]))]
        part = bucket[kept] * 2 + later[kept]
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(kept) else np.zeros(0, np.int64)
        ends = np.append(starts[1:], len(kept))[: len(starts)]
        cut = lambda a: pa.array([a[kept[i:j]].tobytes() for i, j in zip(starts, ends)], pa.binary())
        return {"bucket": pa.array(part[starts] // 2), "repeat": pa.array(part[starts] % 2 > 0), "hashes": cut(hashes), "docs": cut(doc.astype("<i8")), "starts": cut(start.astype("<i4"))}

    def match(table: pa.Table) -> pa.Table:
        sent, sure = table.filter(pc.invert(table["repeat"])), table.filter(table["repeat"])
        hashes, doc, start = read(sent, "hashes", "<u8"), read(sent, "docs", "<i8"), read(sent, "starts", "<i4")
        order = np.lexsort((start, doc, hashes))
        hashes, doc, start = hashes[order], doc[order], start[order]
        new = np.ones(len(order), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        lead = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc != doc[lead]) | (start != start[lead])
        doc = np.concatenate([doc[later], read(sure, "docs", "<i8")])
        start = np.concatenate([start[later], read(sure, "starts", "<i4")])
        group = doc % buckets
        order = np.lexsort((start, doc, group))
        return packed_runs("group", group[order], {"docs": doc[order].astype("<i8"), "starts": start[order].astype("<i4")})

    def gather(table: pa.Table) -> pa.Table:
        doc, start = read(table, "docs", "<i8"), read(table, "starts", "<i4")
        order = np.argsort(doc, kind="stable")
        return packed_runs("doc_id", doc[order], {"starts": start[order]})

    packed = map_texts(texts, "text", ["doc_id"], send, "bucket long, repeat boolean, hashes binary, docs binary, starts binary")
    found = packed.groupBy("bucket").applyInArrow(match, "group long, docs binary, starts binary")
    return found.groupBy("group").applyInArrow(gather, "doc_id long, starts binary")


def repeated_words(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each row may lose, and the texts (doc_id, text, starts) that lose a part.

    The first has doc_id, n_words, sha256 and ``first``: whether no earlier text has the
    same words.  ``starts`` packs the word numbers (32 bits each) of the windows to
    remove.  doc_id must be a whole number.  Rows without one keep all their words.
    """
    summary = stored(word_sequences(docs), "word-sequences")
    firsts = summary.groupBy("sequence").agg(F.min("doc_id").alias("first_id"))
    total = summary.agg(F.sum("n_words")).first()[0] or 0
    chosen = firsts.select(F.col("first_id").alias("doc_id")).join(shared_keys(docs, anchors, total), "doc_id", "left_semi")
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id", "left_semi"), "anchored-texts")
    windows_there = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    found = repeated_windows(texts, windows_there // 6)
    rows = summary.join(firsts, "sequence").withColumn("first", F.coalesce(F.col("doc_id") == F.col("first_id"), F.lit(True)))
    return rows.select("doc_id", "n_words", "sha256", "first"), texts.join(found, "doc_id")


def covered(starts: bytes, n_words: int) -> np.ndarray:
    """Which of a text's words the windows cover."""
    change = np.zeros(n_words + 1, np.int32)
    at = np.frombuffer(starts, "<i4")
    np.add.at(change, at, 1)
    np.add.at(change, at + WINDOW_WORDS, -1)
    return np.cumsum(change[:-1]) > 0


def cut_texts(rows: DataFrame) -> DataFrame:
    """doc_id, n_removed, kept_sha256 and the text left of rows (doc_id, text, starts)."""

    def cut(texts: Texts, columns: list[pa.Array]) -> dict[str, pa.Array]:
        found, own = words(texts), texts.data.tobytes()
        n_removed, digests, left = [], [], []
        for row, starts in enumerate(columns[1].to_pylist()):
            a, b = found.first[row : row + 2]
            gone = covered(starts, b - a)
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            at = int(texts.offsets[row])
            pieces = []
            for i, j in zip(edges[::2], edges[1::2]):
                pieces.append(own[at : found.starts[a + i]])
                at = int(found.starts[a + j]) if a + j < b else int(found.ends[b - 1])
            pieces.append(own[at : texts.offsets[row + 1]])
            left.append(b"".join(pieces).decode())
            n_removed.append(int(gone.sum()))
            digests.append(joined_words(b"".join(pieces)))
        return {"doc_id": columns[0], "n_removed": pa.array(n_removed, pa.int64()), "kept_sha256": pa.array(digests), "left": pa.array(left, pa.string())}

    return map_texts(rows, "text", ["doc_id", "starts"], cut, "doc_id long, n_removed long, kept_sha256 string, left string").dropDuplicates(["doc_id"])


def removal_report(docs: DataFrame) -> DataFrame:
    """Every row's doc_id, n_words, n_removed and kept_sha256, the digest of the words left."""
    rows, changed = repeated_words(docs)
    whole = ~F.col("first") & (F.col("n_words") >= WINDOW_WORDS)
    return rows.join(cut_texts(changed).drop("left"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; rows that lose every word go.

    White space between words that stay together is kept.  Texts without repeats,
    NULL ones too, stay as they are.
    """
    rows, changed = repeated_words(docs)
    rows = rows.join(cut_texts(changed).drop("kept_sha256"), "doc_id", "left").dropDuplicates(["doc_id"])
    gone = (~F.col("first") & (F.col("n_words") >= WINDOW_WORDS)) | F.coalesce(F.col("n_removed") == F.col("n_words"), F.lit(False))
    fate = rows.where(gone | F.col("left").isNotNull()).select(F.col("doc_id").alias("__cut_id"), gone.alias("__gone"), F.col("left").alias("__left"))
    kept = docs.join(fate, docs["doc_id"] == fate["__cut_id"], "left").where("__gone is null or not __gone")
    return kept.withColumn("text", F.coalesce("__left", "text")).select(*docs.columns)
