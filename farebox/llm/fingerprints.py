"""Merkle fingerprints that tell equal texts, likeness and the place of an edit.

A text is cut into paragraphs, which end at a line's end or after a word chosen by
its own hash, so an edit moves no other cut.  Runs of paragraphs form sections,
again cut by content.  A section's hash covers its paragraphs' hashes, and the
root covers the sections' hashes.

A fingerprint is written as ``root:`` (16 hex digits) and then 8 hex digits for each
paragraph, followed by ``/`` where a section ends and ``.`` elsewhere.  Equal
texts have equal fingerprints.  NULL counts as the empty text, which has no
paragraphs.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.text_arrays import Texts, fold, range_hashes, text_slices, words

DOCUMENTS_A_RANGE = 2_000
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


@dataclass
class Trees:
    """Every row's paragraphs: hashes, section ends, each row's first one, and roots."""

    leaves: np.ndarray
    closes: np.ndarray
    first: np.ndarray
    roots: np.ndarray

    def fingerprints(self) -> list[str]:
        shifts = np.arange(28, -4, -4, dtype=np.uint64)
        text = np.empty((len(self.leaves), 9), np.uint8)
        text[:, :8] = _HEX[(self.leaves[:, None] >> shifts & np.uint64(15)).astype(np.intp)]
        text[:, 8] = np.where(self.closes, ord("/"), ord("."))
        whole = text.tobytes().decode()
        bounds = (self.first * 9).tolist()
        return [f"{root:016x}:{whole[a:b]}" for root, a, b in zip(self.roots.tolist(), bounds, bounds[1:])]


def trees(texts: Texts) -> Trees:
    """Cut and hash every text of a slice."""
    found, n = words(texts), len(texts.data)
    cut = np.zeros(n + 1, bool)
    chosen = np.flatnonzero(found.hashes % np.uint64(4) == 0) + 1
    cut[found.starts[chosen[chosen < len(found)]]] = True
    cut[1:][texts.data == 0x0A] = True
    cut[texts.offsets] = True
    cut[n] = False
    starts = np.flatnonzero(cut)
    whole = range_hashes(texts.data, starts, np.append(starts[1:], n)[: len(starts)])
    leaves = whole & np.uint64(0xFFFFFFFF)
    first = np.searchsorted(starts, texts.offsets)
    closes = leaves % np.uint64(8) == 0
    closes[first[1:][first[1:] > first[:-1]] - 1] = True
    ends = np.flatnonzero(closes) + 1
    sections = fold(whole, np.append(0, ends[:-1])[: len(ends)], ends)
    inner = np.searchsorted(ends, first, "right")
    return Trees(leaves, closes, first, fold(sections, inner[:-1], inner[1:]))


def likeness(a: Trees, b: Trees) -> np.ndarray:
    """Twice the paragraphs that both of a row's trees hold, by those of each; 1 for equal ones."""

    def keys(t: Trees) -> np.ndarray:
        return np.unique(np.repeat(np.arange(len(t.first) - 1, dtype=np.uint64), np.diff(t.first)) << np.uint64(32) | t.leaves)

    def by_row(k: np.ndarray) -> np.ndarray:
        return np.bincount((k >> np.uint64(32)).astype(np.intp), minlength=len(a.roots))

    ka, kb = keys(a), keys(b)
    total = by_row(ka) + by_row(kb)
    return np.where(a.roots == b.roots, 1.0, 2 * by_row(np.intersect1d(ka, kb, True)) / np.maximum(total, 1))


def edited_paragraphs(a: str, b: str) -> list[int]:
    """Numbers of the paragraphs of fingerprint ``a`` that ``b`` lacks.

    Equal roots end the comparison, and only sections that ``b`` lacks are looked into.
    """
    if a[:16] == b[:16]:
        return []
    there = set(b[17:].split("/"))
    known = {p for s in there for p in s.split(".")}
    found, at = [], 0
    for section in a[17:].split("/")[:-1]:
        paragraphs = section.split(".")
        if section not in there:
            found += [at + i for i, p in enumerate(paragraphs) if p not in known]
        at += len(paragraphs)
    return found


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and the text of the next row by doc_id; after the last comes the first.

    Rows are grouped by ranges of ids, and each range is lent the first row of the
    next one, so texts move once and no task sees all rows.  Rows with one
    doc_id follow each other by text; rows without a doc_id come first.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 62)))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    low, high, n = docs.where("doc_id is not null").agg(F.min("key"), F.max("key"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0)) * DOCUMENTS_A_RANGE // max(1, n))
    group = F.floor((F.greatest("key", F.lit(low or 0)) - F.lit(low or 0)) / F.lit(width))
    docs = docs.withColumn("range", group)
    order = Window.partitionBy(F.lit(0)).orderBy("range")
    last = F.max("range").over(Window.partitionBy(F.lit(0)))
    before = docs.select("range").distinct().select("range", F.coalesce(F.lag("range").over(order), last).alias("lent_to"))
    # Each task sends one text for each range it reads, not all of them.
    firsts = docs.groupBy("range").agg(F.min(F.struct("key", "text")).alias("first")).join(before, "range")
    lent = firsts.select(F.lit(None).alias("doc_id"), "first.key", "first.text", F.col("lent_to").alias("range"), F.lit(True).alias("lent"))
    rows = docs.select("doc_id", "key", "text", "range", F.lit(False).alias("lent")).union(lent)
    following = F.lead("text").over(Window.partitionBy("range").orderBy("lent", "key", "text"))
    return rows.withColumn("next_text", following).where("not lent").select("doc_id", "text", "next_text")


def as_texts(texts: list[bytes]) -> Texts:
    return Texts(0, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter comes from the next text.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, the
    likeness of the text to its edited copy and to the next text, and the first
    edited paragraph (NULL if none differs).
    """

    def run(batches):
        for batch in batches:
            following = batch.column(2)
            for texts in text_slices(batch.column(1)):
                n = len(texts)
                after = as_texts([t.encode() for t in following.slice(texts.first_row, n).to_pylist()])
                leads = [np.flatnonzero((t.data & 0xC0) != 0x80) for t in (texts, after)]
                bounds = [np.searchsorted(at, t.offsets) for at, t in zip(leads, (texts, after))]
                chars = np.diff(bounds[0])
                taken = np.minimum(chars // 4, np.diff(bounds[1]))
                stop = np.append(leads[0], len(texts.data))[bounds[0][1:] - chars // 4]
                upto = np.append(leads[1], len(after.data))[bounds[1][:-1] + taken]
                own, new = texts.data.tobytes(), after.data.tobytes()
                edited = [own[a:b] + new[c:d] for a, b, c, d in zip(texts.offsets.tolist(), stop.tolist(), after.offsets.tolist(), upto.tolist())]
                mine, changed, theirs = trees(texts), trees(as_texts(edited)), trees(after)
                a, b = mine.fingerprints(), changed.fingerprints()
                out = {
                    "doc_id": batch.column(0).slice(texts.first_row, n),
                    "n_chars": pa.array(chars, pa.int64()),
                    "edited_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in edited]),
                    "fingerprint": pa.array(a),
                    "edited_fingerprint": pa.array(b),
                    "near_edited": pa.array(likeness(mine, changed)),
                    "near_next": pa.array(likeness(mine, theirs)),
                    "first_edit": pa.array([next(iter(edited_paragraphs(x, y)), None) for x, y in zip(a, b)], pa.int32()),
                }
                yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, first_edit int"
    return with_next_text(docs).mapInArrow(run, schema)
