"""SentencePiece encoding and decoding of whole texts with array operations.

Words of equal length are encoded together by Viterbi: at each position the pieces
that end there are found by probing sorted piece hashes with substring hashes, and
the best one is kept as a backpointer.  For a byte-pair model "best" means the only
piece that merging would leave there: two neighbours are possible only if merging
their joined text leaves both whole.  The ids are therefore those of the model's own
merges.  Characters without a piece are written as bytes.

A text is split before each space.  Each distinct word is encoded with its space once
for every worker, and spaces left on their own are joined last, as the model does.
NULL and empty texts have no ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from farebox.llm.jobs_support import map_texts
from farebox.llm.text_arrays import Folded, Texts, fold, word_keys

SPACE = "▁"
REMEMBERED_WORDS = 500_000
_NEVER = np.int64(1) << 40


def space_table(spaces: dict[int, int]) -> np.ndarray:
    """How runs of spaces are cut, given the pieces by length: the longest that fits first."""
    most = max(spaces)
    table = np.full((most + 1, most), -1)
    for run in range(1, most + 1):
        at = 0
        while at < run:
            size = max(k for k in spaces if k <= run - at)
            table[run, at] = spaces[size]
            at += size
    return table


@dataclass
class Pieces:
    """A byte-pair model's pieces: how each is merged, and which neighbours merge to what."""

    texts: list[bytes]
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray
    hashes: np.ndarray
    hash_ids: np.ndarray
    longest: int
    byte_ids: np.ndarray
    #: Pairs of neighbouring characters within pieces, in order; no merge joins any others.
    touching: np.ndarray
    #: By a run's length and a place in it: the piece of spaces that begins there, or -1.
    spaces: np.ndarray

    @classmethod
    def read(cls, model_file: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(n)]
        ids = {p: i for i, p in enumerate(names) if not special[i]}
        spaces = {len(p): i for p, i in ids.items() if not p.strip(SPACE)}
        ids = {p: i for p, i in ids.items() if p == SPACE or p.strip(SPACE)}
        rank = {p: -model.get_score(i) for p, i in ids.items()}
        merged = [r for p, r in rank.items() if len(p) > 1]
        if len(set(merged)) < len(merged) or 1 not in spaces or any(SPACE in p[1:] for p in ids):
            raise ValueError(f"{model_file} is not a byte-pair model that splits at spaces and ranks each merge")
        order = np.full(n, -1, np.int64)
        left, right = np.full(n, -1), np.full(n, -1)
        pairs, whole = {}, []
        for piece, i in ids.items():
            pairs |= {(ids[piece[:k]], ids[piece[k:]]): i for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids}
            parts = list(piece)
            while len(parts) > 1:
                best = min(range(len(parts) - 1), key=lambda k: rank.get(parts[k] + parts[k + 1], np.inf))
                if parts[best] + parts[best + 1] not in ids:
                    break
                if len(parts) == 2:
                    left[i], right[i] = ids.get(parts[0], -1), ids.get(parts[1], -1)
                parts[best : best + 2] = [parts[best] + parts[best + 1]]
            if len(parts) == 1:
                whole.append(piece)
                order[i] = rank[piece] if len(piece) > 1 else -1
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        by_key = np.argsort(keys)
        codes = [np.frombuffer(p.encode("utf-32-le"), np.uint32).astype(np.uint64) for p in whole]
        ends = np.cumsum([len(c) for c in codes])
        hashes = fold(np.concatenate(codes), np.append(0, ends[:-1]), ends)
        by_hash = np.argsort(hashes)
        touching = np.unique(np.array([ord(a) << 32 | ord(b) for p in ids for a, b in zip(p, p[1:])], np.int64))
        texts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        return cls(texts, order, left, right, keys[by_key], np.array(list(pairs.values()))[by_key], hashes[by_hash],
                   np.array([ids[p] for p in whole])[by_hash], max(map(len, whole)), byte_ids, touching, space_table(spaces))

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of pieces a and b leaves both whole.

        The merges that made both are undone from the last to the first.  The pair
        would have joined if the parts that touch merge to a piece before either is
        taken up by its own neighbour.  Of equal merges the one further left is first.
        """
        ok = np.ones(len(a), bool)
        at = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[at], b[at]
        until_a, until_b = np.full(len(at), _NEVER), np.full(len(at), _NEVER)
        while len(at):
            key = a << 32 | b
            k = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            joined = np.where(self.pair_keys[k] == key, self.rank[self.pair_ids[k]], _NEVER)
            crossed = (joined < until_a) & (joined <= until_b)
            ok[at[crossed]] = False
            undo_a = self.rank[a] > self.rank[b]
            open_ = ~crossed & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            until_a = np.where(undo_a, self.rank[a], until_a)[open_]
            until_b = np.where(undo_a, until_b, self.rank[b])[open_]
            a, b = np.where(undo_a, self.right[a], a)[open_], np.where(undo_a, b, self.left[b])[open_]
            at = at[open_]
        return ok

    def encode_equal(self, codes: np.ndarray) -> list[list[int]]:
        """Ids of equally long words, given as rows of code points."""
        n, length = codes.shape
        substrings = Folded(codes.astype(np.uint64).reshape(-1))
        last = np.full((n, length + 1), -1, np.int64)
        back = np.zeros((n, length + 1), np.int64)
        row = np.arange(n) * length
        for end in range(1, length + 1):
            # A character without a piece stands alone and is negative here.
            last[:, end], back[:, end] = -1 - codes[:, end - 1].astype(np.int64), 1
            for size in range(1, min(end, self.longest) + 1):
                h = substrings.ranges(row + end - size, row + end)
                k = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                fits = np.flatnonzero(self.hashes[k] == h)
                piece = self.hash_ids[k[fits]]
                best = self.stay_apart(last[fits, end - size], piece)
                last[fits[best], end], back[fits[best], end] = piece[best], size
        out: list[list[int]] = [[] for _ in range(n)]
        at, live = np.full(n, length), np.arange(n)
        while len(live):
            for i, p in zip(live.tolist(), last[live, at[live]].tolist()):
                out[i] += [p] if p >= 0 else self.byte_ids[list(chr(-1 - p).encode())[::-1]].tolist()
            at[live] -= back[live, at[live]]
            live = live[at[live] > 0]
        return [ids[::-1] for ids in out]


class WordIds:
    """Ids of words with the space before them, remembered up to a fixed number of words."""

    def __init__(self, model_file: str):
        self.pieces = Pieces.read(model_file)
        self._forget()

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; a word is cut where two characters can't be joined, which keeps the parts short."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        pair = codes[:-1] << 32 | codes[1:]
        known = self.pieces.touching
        cut = known[np.minimum(np.searchsorted(known, pair), len(known) - 1)] != pair
        cut[ends[:-1] - 1] = True
        starts = np.append(0, np.flatnonzero(cut) + 1)
        lengths = np.diff(np.append(starts, len(codes)))
        found: list[list[int]] = [[]] * len(starts)
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            parts, which = np.unique(codes[starts[at][:, None] + np.arange(length)], axis=0, return_inverse=True)
            ids = self.pieces.encode_equal(parts)
            for i, k in zip(at.tolist(), which.ravel().tolist()):
                found[i] = ids[k]
        bounds = np.searchsorted(starts, np.append(0, ends)).tolist()
        return [found[a] if b - a == 1 else list(chain.from_iterable(found[a:b])) for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice's texts, and where each text's ids begin and end."""
        own = texts.data.tobytes()
        # Every text gets a space in front, and the model's sign for a space is one.
        rows = [b" " + own[a:b] if b > a else b"" for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())]
        own = b"".join(rows)
        if SPACE.encode() in own:
            rows = [r.replace(SPACE.encode(), b" ") for r in rows]
            own = b"".join(rows)
        data, offsets = np.frombuffer(own, np.uint8), np.cumsum([0, *map(len, rows)])
        starts = np.flatnonzero(data == 0x20)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys, sample, which = np.unique(word_keys(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED_WORDS:
            self._forget()
        known = np.fromiter(map(self.place.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(known < 0)
        if len(new):
            found = self._encode_words([SPACE + own[a + 1 : b].decode() for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
            known[new] = np.arange(len(new)) + len(self.place)
            self.place.update(zip(keys[new].tolist(), known[new].tolist()))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.first = np.append(self.first, self.first[-1] + np.cumsum(lengths))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum())))
        word = known[which]
        n = self.first[word + 1] - self.first[word]
        after = np.cumsum(n)
        ids = self.ids[np.repeat(self.first[word] - (after - n), n) + np.arange(after[-1] if len(after) else 0)]
        return self._join_spaces(ids, np.append(0, after)[np.searchsorted(starts, offsets)])

    def _join_spaces(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace runs of single spaces by the pieces for several, the longest first."""
        table = self.pieces.spaces
        alone = np.append(ids == table[1, 0], False)
        joins = alone[1:] & alone[:-1]
        joins[bounds[1:-1][bounds[1:-1] > 0] - 1] = False
        group = np.append(0, np.cumsum(~joins[:-1]))[: len(ids)]
        place = np.arange(len(ids)) - np.searchsorted(group, group)
        most = len(table) - 1
        size = np.bincount(group, minlength=1)[group] - place // most * most
        ids = np.where(alone[:-1], table[np.minimum(size, most), place % most], ids)
        keep = ids >= 0
        return ids[keep], np.append(0, np.cumsum(keep))[bounds]


@cache
def word_ids(model_file: str) -> WordIds:
    """This worker's encoder for a model file, made once."""
    return WordIds(model_file)


def decode_ids(ids: list[int], texts: list[bytes]) -> str:
    """The text of some ids; bytes that form no character become U+FFFD."""
    return b"".join(map(texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_ids, ids, and whether decoding them gives the text back.

    Only texts that hold the model's own sign for a space (U+2581) don't come back.
    """

    def encode(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        coder = word_ids(model_file)
        ids, bounds = coder.encode(texts)
        own, table = texts.data.tobytes(), coder.pieces.texts
        every = ids.tolist()
        same = [
            b"".join(map(table.__getitem__, every[i:j]))[1:] == own[a:b]
            for i, j, a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
        ]
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
        return {"doc_id": rows[0], "n_ids": pa.array(np.diff(bounds), pa.int64()), "ids": lists, "restored": pa.array(same)}

    return map_texts(docs, "text", ["doc_id"], encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_ids long, ids array<int>, restored boolean")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the text of ``ids``; a NULL list gives NULL."""

    def run(batches):
        table = word_ids(model_file).pieces.texts
        for batch in batches:
            texts = [None if ids is None else decode_ids(ids, table) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
