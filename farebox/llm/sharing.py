"""Count the keys that each row shares with other rows, where a row has hundreds of keys.

A row for each key would cost far more to shuffle than the keys themselves.  So each
slice of texts sends, for every bucket of hashes, one packed row with its distinct
keys.  A key that many rows of a slice share is sent once, which bounds what a
frequent key can gather in one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.jobs_support import map_texts
from farebox.llm.text_arrays import Texts

KEYS_A_BUCKET = 2_000_000

#: Gives a slice's keys: hash, row in the slice, and whether a match needs no other such key.
KeysOf = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]


#: Stands for a row whose share in a key is counted in its slice already.
COUNTED = np.int64(-(2**63))


def packed_runs(name: str, key: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row for each run of equal keys, with each column's numbers there packed."""
    at = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    ends = np.append(at[1:], len(key))[: len(at)]
    cut = lambda a: pa.array([a[i:j].tobytes() for i, j in zip(at, ends)], pa.binary())
    return pa.table({name: pa.array(key[at], pa.int64())} | {c: cut(a) for c, a in columns.items()})


def read(table: pa.Table, column: str, kind: str) -> np.ndarray:
    """The packed numbers of all rows of a column."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def shared_keys(docs: DataFrame, keys_of: KeysOf, expected_keys: int) -> DataFrame:
    """doc_id and ``shared``: how many of its keys another row has too, if any.

    At least one of a key's holders must have it marked as a reference.  39 bits of
    a hash are compared within a bucket, so about one row in a thousand counts a
    key too many; none counts too few.  doc_id must be a whole number, and rows
    without one are left out.
    """
    buckets = max(1, -(-expected_keys // KEYS_A_BUCKET))

    def send(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        hashes, row, reference = keys_of(texts)
        doc = rows[0].to_numpy(zero_copy_only=False).astype("<i8")
        order = np.argsort(hashes, kind="stable")
        first = np.ones(len(order), bool)
        first[1:] = hashes[order[1:]] != hashes[order[:-1]]
        group = np.cumsum(first) - 1
        at, times = order[first], np.diff(np.append(np.flatnonzero(first), len(order)))
        held = np.bincount(row[order[times[group] > 1]], minlength=len(texts)).astype("<i4")
        marked = np.zeros(len(at), bool)
        marked[group[reference[order]]] = True
        bucket = (hashes[at] % np.uint64(buckets)).astype(np.int64)
        ids = np.where(times > 1, COUNTED, doc[row[at]])
        # In text order within a bucket, so neighbouring doc_ids are alike and compress.
        sent = np.lexsort((at, bucket))
        keys = hashes[at[sent]]
        high = ((keys >> np.uint64(24)).astype(np.uint8) & 0xFE) | marked[sent]
        out = packed_runs("bucket", bucket[sent], {"low": (keys >> np.uint64(32)).astype("<u4"), "high": high, "docs": ids[sent]})
        known = np.flatnonzero(held)
        once = lambda a: pa.array([a[known].tobytes(), *[b""] * len(out)][: len(out)], pa.binary())
        return {c: out[c].combine_chunks() for c in out.column_names} | {"known": once(doc), "held": once(held)}

    def match(table: pa.Table) -> pa.Table:
        low, high, ids = read(table, "low", "<u4"), read(table, "high", "u1"), read(table, "docs", "<i8")
        key = low.astype(np.uint64) << np.uint64(8) | high
        order = np.argsort(key)
        starts = np.flatnonzero(np.append(True, key[order[1:]] >> np.uint64(1) != key[order[:-1]] >> np.uint64(1))[: len(key)])
        times = np.diff(np.append(starts, len(key)))
        # Marked keys sort last among equal ones.
        hit = (times > 1) & (key[order[starts + times - 1]] & np.uint64(1) > 0)
        ids = ids[order[np.repeat(hit, times)]]
        return summed(np.append(ids[ids != COUNTED], read(table, "known", "<i8")), np.append(np.ones((ids != COUNTED).sum(), "<i4"), read(table, "held", "<i4")))

    def summed(ids: np.ndarray, counts: np.ndarray) -> pa.Table:
        ids, which = np.unique(ids, return_inverse=True)
        counts = np.bincount(which, counts, len(ids)).astype("<i4")
        order = np.argsort(ids % buckets, kind="stable")
        return packed_runs("part", ids[order] % buckets, {"docs": ids[order], "counts": counts[order]})

    def total(table: pa.Table) -> pa.Table:
        ids, which = np.unique(read(table, "docs", "<i8"), return_inverse=True)
        return pa.table({"doc_id": pa.array(ids), "shared": pa.array(np.bincount(which, read(table, "counts", "<i4"), len(ids)).astype(np.int64))})

    numbered = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    packed = map_texts(numbered, "text", ["doc_id"], send, "bucket long, low binary, high binary, docs binary, known binary, held binary")
    parts = packed.groupBy("bucket").applyInArrow(match, "part long, docs binary, counts binary")
    return parts.groupBy("part").applyInArrow(total, "doc_id long, shared long")
