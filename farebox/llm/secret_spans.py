"""Secrets in texts: known formats by pattern, others by a linear-chain model.

Three patterns find assigned values, access keys and long hexadecimal strings.  A
linear-chain conditional random field then tags every token as outside a secret, at
its beginning or inside.  It looks at the token's shape, at the words before it and
at how the whole file looks, and adds secrets that no pattern names.  It learns from
the patterns' own finds, with the patterns hidden, on a bounded sample of texts.

Places are code points, with the end exclusive.  NULL and empty texts hold none.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.jobs_support import map_texts
from farebox.llm.text_arrays import WHITE_SPACE, Texts, range_hashes, runs_by_class, text_slices

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
#: One of these stands in every match of ASSIGN, in either case.
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX_LENGTH = 16
VALUE_LENGTH = 12
KINDS = ("assign", "access", "hex", "tagged")

SAMPLE_TEXTS = 2_000
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

#: Words that often stand before a secret.
KEYWORDS = ("password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "auth", "bearer", "credential", "credentials", "private_key", "access_key", "client_secret")

_TOKEN = np.full(256, 2, np.uint8)
_TOKEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100), *b"+/_.=-"]] = 1
_TOKEN[WHITE_SPACE] = 0
_IS_HEX = np.zeros(256, np.uint8)
_IS_HEX[[*range(0x30, 0x3A), *range(0x61, 0x67)]] = 1


def _between(low: int, high: int) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[low:high] = 1
    return table


@dataclass(frozen=True)
class Field:
    """Weights of a linear-chain conditional random field with three tags."""

    emission: np.ndarray
    transition: np.ndarray


def pattern_spans(texts: Texts) -> list[tuple[int, int, int, int]]:
    """(start byte, kind, end byte, first byte of the secret) of every pattern's finds, in order."""
    own = texts.data.tobytes()
    lower = own.lower()
    found = []
    for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        # A plain search for the pattern's words is far faster than the pattern.
        if any(lower.find(word, a, b) >= 0 for word in ASSIGN_WORDS):
            found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(own, a, b) if m.end(2) - m.start(2) >= VALUE_LENGTH]
        if own.find(b"AKIA", a, b) >= 0:
            found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(own, a, b)]
    starts, ends = runs_by_class(texts, _IS_HEX)
    long = ends - starts >= HEX_LENGTH
    found += [(a, 2, b, a) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
    return sorted(found)


def token_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens' first and end bytes, their rows, and a table of 0/1 features."""
    data = texts.data
    starts, ends = runs_by_class(texts, _TOKEN)
    row = np.searchsorted(texts.offsets, starts, "right") - 1
    length = ends - starts

    def share(table: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(table[data], dtype=np.int32))
        return total[ends] - total[starts]

    digits, upper, lower = (share(_between(a, b)) for a, b in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B)))
    wide = share(_between(0x80, 0x100)) > 0
    hexed = share(_IS_HEX.astype(np.int32)) == length
    keyed = np.isin(range_hashes(data, starts, ends, lower=True), _keywords())
    sign = (length == 1) & np.isin(data[starts] if len(starts) else data[:0], np.frombuffer(b"=:", np.uint8))
    quote = (length == 1) & np.isin(data[starts] if len(starts) else data[:0], np.frombuffer(b"\"'", np.uint8))

    def before(flag: np.ndarray, steps: int) -> np.ndarray:
        out = np.zeros(len(flag), bool)
        if len(flag) > steps:
            out[steps:] = flag[:-steps] & (row[steps:] == row[:-steps])
        return out

    mixed = (digits > 0) & (upper + lower > 0)
    coded = np.bincount(row[mixed & (length >= 12)], minlength=len(texts)) * 50 > np.bincount(row, minlength=len(texts))
    columns = [
        np.ones(len(starts), bool), length >= 8, length >= 12, length >= 16, length >= 24, length >= 40,
        digits > 0, digits == length, digits * 5 >= length, mixed, (upper > 1) & (lower > 1), hexed, wide,
        digits + upper + lower < length, mixed & (length >= 16), mixed & (length >= 24),
        before(sign, 1), before(sign, 2), before(quote, 1), before(keyed, 1), before(keyed, 2), before(keyed, 3),
        coded[row] if len(row) else np.zeros(0, bool),
    ]
    return starts, ends, row, np.stack(columns, axis=1)


def _keywords() -> np.ndarray:
    return np.concatenate([range_hashes(t.data, t.offsets[:-1], t.offsets[1:], lower=True) for t in text_slices(pa.array(KEYWORDS))])


def silver_tags(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Tag the tokens that the patterns' secrets touch."""
    tags = np.zeros(len(starts), np.int8)
    for _, _, end, first in spans:
        a, b = np.searchsorted(ends, first, "right"), np.searchsorted(starts, end)
        tags[a:b] = INSIDE
        tags[a] = BEGIN
    return tags


def fit(x: np.ndarray, tags: np.ndarray, steps: int = 150, rate: float = 0.3, l2: float = 1e-4) -> Field:
    """Maximise the tags' likelihood over equally long windows (n, length, features)."""
    n, length, k = x.shape
    w, t = np.zeros((k, 3)), np.zeros((3, 3))
    gw, gt = np.full_like(w, 1e-8), np.full_like(t, 1e-8)
    flat, truth = x.reshape(-1, k).astype(np.float32), np.eye(3)[tags]
    seen = np.einsum("nia,nib->ab", truth[:, :-1], truth[:, 1:])
    for _ in range(steps if n else 0):
        e = (flat @ w).reshape(n, length, 3)
        forward, backward = [e[:, 0]], [np.zeros((n, 3))]
        for i in range(1, length):
            forward.append(e[:, i] + np.logaddexp.reduce(forward[-1][:, :, None] + t, axis=1))
            backward.append(np.logaddexp.reduce((backward[-1] + e[:, length - i])[:, None, :] + t, axis=2))
        backward.reverse()
        total = np.logaddexp.reduce(forward[-1], axis=1)[:, None]
        tag = np.exp(np.stack([f + b - total for f, b in zip(forward, backward)], axis=1))
        pairs = sum(np.exp(forward[i][:, :, None] + t + (e[:, i + 1] + backward[i + 1])[:, None, :] - total[:, :, None]).sum(0) for i in range(length - 1))
        dw, dt = flat.T @ (truth - tag).reshape(-1, 3) / n - l2 * w, (seen - pairs) / n - l2 * t
        gw, gt = gw + dw * dw, gt + dt * dt
        w, t = w + rate * dw / np.sqrt(gw), t + rate * dt / np.sqrt(gt)
    return Field(w.astype(np.float32), t)


def train_secrets(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, reach: int = 3) -> Field:
    """Learn from windows around long tokens and numbers of at most ``sample_texts`` texts.

    The sample is the texts with the smallest hashes.  Without texts nothing is tagged.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")

    def windows(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        starts, ends, row, x = token_features(texts)
        tags = silver_tags(starts, ends, pattern_spans(texts))
        at = np.flatnonzero((ends - starts >= 12) | x[:, 6] | (tags > 0))
        at = at[(at >= reach) & (at < len(starts) - reach)]
        at = at[row[at - reach] == row[at + reach]]
        near = at[:, None] + np.arange(-reach, reach + 1)
        packed = np.concatenate([x[near].reshape(len(at), -1), tags[near].astype(np.uint8)], axis=1, dtype=np.uint8)
        # Equal windows teach once, so copied texts count no more than others.
        return {"window": pa.array([w.tobytes() for w in np.unique(packed, axis=0)], pa.binary())}

    found = map_texts(sample, "text", [], windows, "window binary").distinct().orderBy("window").collect()
    width = 2 * reach + 1
    if not found:
        return Field(np.zeros((1, 3), np.float32), np.zeros((3, 3)))
    table = np.frombuffer(b"".join(r[0] for r in found), np.uint8).reshape(len(found), -1)
    return fit(table[:, :-width].reshape(len(found), width, -1), table[:, -width:])


def decode(field: Field, x: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The best tags of every text's tokens, by Viterbi.

    A token is surely outside if its own scores say so by more than any transitions
    could make up for.  Such tokens part the chains, and only the rest is searched.
    """
    tags = np.zeros(len(x), np.int8)
    if len(x) == 0 or x.shape[1] != len(field.emission):
        return tags
    e = x.astype(np.float32) @ field.emission
    t = field.transition
    # The most that any neighbours' transitions can favour each tag over outside.
    favour = np.maximum((t[:, BEGIN:] - t[:, :BEGIN]).max(axis=0), 0) + np.maximum((t[BEGIN:] - t[:BEGIN]).max(axis=1), 0)
    open_ = np.flatnonzero((e[:, :BEGIN] - e[:, BEGIN:] <= favour).any(axis=1))
    if not len(open_):
        return tags
    heads = np.flatnonzero(np.append(True, (np.diff(open_) > 1) | (np.diff(row[open_]) > 0)))
    length = np.diff(np.append(heads, len(open_)))
    # All chains advance together, the longest first, so those still going stand in front.
    order = np.argsort(-length, kind="stable")
    first, length = open_[heads][order], length[order]
    last = first + length - 1
    alive = np.searchsorted(-length, -np.arange(length[0]), "left")
    from_outside = (first > 0) & (row[first - 1] == row[first])
    to_outside = row[np.minimum(last + 1, len(x) - 1)] == row[last]
    to_outside &= last + 1 < len(x)
    score = e[first] + np.where(from_outside[:, None], t[OUTSIDE], 0)
    back = np.zeros((len(x), len(t)), np.int8)
    for step in range(1, int(length[0])):
        n = alive[step]
        at = first[:n] + step
        reached = score[:n, :, None] + t
        back[at] = reached.argmax(axis=1)
        score[:n] = reached.max(axis=1) + e[at]
    tag = (score + np.where(to_outside[:, None], t[:, OUTSIDE], 0)).argmax(axis=1)
    for step in range(int(length[0]) - 1, -1, -1):
        n = alive[step]
        at = first[:n] + step
        tags[at] = tag[:n]
        tag[:n] = back[at, tag[:n]]
    return tags


def all_spans(field: Field, texts: Texts) -> list[tuple[int, int, int, int]]:
    """The patterns' finds and the tagged secrets that none of them overlaps, like ``pattern_spans``."""
    spans = pattern_spans(texts)
    starts, ends, row, x = token_features(texts)
    tags = decode(field, x, row)
    change = np.zeros(len(texts.data) + 1, np.int32)
    for a, _, b, _ in spans:
        change[a] += 1
        change[b] -= 1
    taken = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
    begins = np.flatnonzero((tags > 0) & ((tags == BEGIN) | (np.append(0, tags[:-1]) == OUTSIDE)))
    for a in begins.tolist():
        b = a
        while b + 1 < len(tags) and tags[b + 1] == INSIDE and row[b + 1] == row[a]:
            b += 1
        if taken[ends[b]] == taken[starts[a]]:
            spans.append((int(starts[a]), 3, int(ends[b]), int(starts[a])))
    return sorted(spans)


def find_secrets(docs: DataFrame, field: Field) -> DataFrame:
    """doc_id and ``secrets``: kind, start and end of every find, in text order.

    Tagged secrets that a pattern's find overlaps are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.list_(pa.struct({"start": pa.int64(), "kind": pa.int32(), "end": pa.int64()}))

    def scan(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        spans = all_spans(shared.value, texts)
        chars = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
        found: list[list] = [[] for _ in range(len(texts))]
        of = (np.searchsorted(texts.offsets, [s[0] for s in spans], "right") - 1).tolist()
        for r, (a, kind, b, _) in zip(of, spans):
            base = chars[texts.offsets[r]]
            found[r].append({"start": int(chars[a] - base), "kind": kind, "end": int(chars[b] - base)})
        return {"doc_id": rows[0], "secrets": pa.array(found, span)}

    found = map_texts(docs, "text", ["doc_id"], scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets array<struct<start:long,kind:int,end:long>>")
    name = lambda s: F.array(*map(F.lit, KINDS))[s["kind"]]
    return found.withColumn("secrets", F.transform("secrets", lambda s: F.struct(name(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def redacted(docs: DataFrame, field: Field, mark: str = "<secret>") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret in ``text``; what names a secret stays.

    A NULL text becomes the empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    keep = [c for c in docs.columns if c != "text"]

    def hide(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        own, cuts = texts.data.tobytes(), [(a, b) for _, _, b, a in all_spans(shared.value, texts)]
        at, pieces, out = 0, [], []
        cuts.sort(reverse=True)
        for end in texts.offsets[1:].tolist():
            while cuts and cuts[-1][0] < end:
                a, b = cuts.pop()
                if b > at:
                    pieces += [own[at : max(a, at)], mark.encode() if a >= at else b""]
                    at = b
            out.append((b"".join(pieces) + own[at:end]).decode())
            at, pieces = end, []
        return dict(zip(keep, rows)) | {"text": pa.array(out, pa.string())}

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return map_texts(docs, "text", keep, hide, f"{kinds}text string").select(*docs.columns)
