"""Words and their hashes for whole Arrow batches of text, without a Python loop per word.

A batch's texts lie end to end in one UTF-8 buffer.  Words are found on that
buffer with array operations and hashed by a polynomial over their bytes, so
the cost per word is a few nanoseconds.  Batches are taken in slices of about a
megabyte, because the arrays made for a slice are up to a hundred times its size;
one text longer than a slice is taken whole.

Hashes have 64 bits.  Two different words or word runs share one with a
probability of about 5e-20, so among a billion distinct runs a single false
match is expected once in some 37 corpora.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def lower_ascii(values: np.ndarray) -> np.ndarray:
    """A 256-entry byte table in which A-Z have the values of a-z."""
    out = values.copy()
    out[0x41:0x5B] = values[0x61:0x7B]
    return out


_EXACT, _LOWER = _BYTE_VALUES, lower_ascii(_BYTE_VALUES)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for n positions."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Texts:
    """Some rows' texts end to end; row i has bytes offsets[i] to offsets[i + 1]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in text order: byte range, hash, and each row's first word number."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word, counted within the slice."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about ``slice_bytes``; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1)
        yield Texts(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def runs(texts: Texts, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the maximal runs of bytes outside ``gap`` (a 256-entry table)."""
    n = len(texts.data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~gap[texts.data]
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:-1]
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    return fold((_LOWER if lower else _EXACT)[data], starts, ends)


def word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``range_hashes`` by which words may be remembered.

    Very long words can be made to share such a hash, so they get one that can't be aimed at.
    """
    keys = range_hashes(data, starts, ends)
    for i in np.flatnonzero(ends - starts > LONG_WORD).tolist():
        keys[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return keys


class Folded:
    """64-bit hashes of any ranges of some 64-bit values, after one pass over them."""

    def __init__(self, values: np.ndarray):
        power, self.inverse = _power_tables(len(values) + 1)
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.total[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def fold(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash of the 64-bit values in each range, which depends on their order."""
    return Folded(values).ranges(starts, ends)


def words(texts: Texts, gap: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """The words of a slice: maximal runs of bytes outside ``gap``."""
    starts, ends = runs(texts, gap)
    return Words(starts, ends, range_hashes(texts.data, starts, ends, lower), np.searchsorted(starts, texts.offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; entry i is the run from word i.

    Runs are joined from halves, so the work grows with log(length).  Runs that
    cross from one row into the next are included: the caller masks them.
    """
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    whole, size, block, at = None, 0, hashes, 1
    while True:
        if length & at:
            if whole is None:
                whole = block
            else:
                n = min(len(whole), len(block) - size)
                whole = mix(whole[:n] * np.uint64(_BASE) + block[size : size + n])
            size += at
        if size == length:
            return whole[: len(hashes) - length + 1]
        block = mix(block[:-at] * np.uint64(_INVERSE) + block[at:])
        at *= 2


def signed(h: np.ndarray) -> pa.Array:
    """Hashes as a Spark long column."""
    return pa.array(np.ascontiguousarray(h).view(np.int64))


def runs_by_class(texts: Texts, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the maximal runs of bytes of one class; class 0 is left out."""
    if len(texts.data) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = classes[texts.data]
    cut = np.ones(len(kind) + 1, bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    cut[texts.offsets] = True
    at = np.flatnonzero(cut)
    inside = kind[at[:-1]] > 0
    return at[:-1][inside], at[1:][inside]
