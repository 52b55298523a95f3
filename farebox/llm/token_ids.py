"""Token ids of whole texts, with each distinct word tokenized once per worker.

A byte-level BPE tokenizer splits a text before it merges, and always splits in
front of white space that follows a word.  A text's ids are therefore the ids
of its pieces "white space + word" in order.  Pieces repeat a lot, so a worker
remembers theirs and a text costs an array lookup instead of a new encoding.
"""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import chain, repeat

import numpy as np
import tiktoken

from farebox.llm.text_arrays import WHITE_SPACE, Texts, word_keys

REMEMBERED_PIECES = 400_000

#: How byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable
    Latin-1 characters for themselves, letters from U+0100 on for the rest."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def open_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file as an encoding that is fast on short strings.

    Merge ranks are taken from the ids, so the file's merges must be numbered
    in order, as such files are; another file is refused.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, letters = spec["model"]["vocab"], byte_letters()
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer with merges in the order of ids")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class PieceIds:
    """Ids of word pieces, remembered up to a fixed number of pieces."""

    def __init__(self, tokenizer_file: str):
        self.encoding = open_encoding(tokenizer_file)
        self.special = re.compile("|".join(map(re.escape, sorted(self.encoding.special_tokens_set))) or r"(?!)")
        self._forget()

    def _encode(self, piece: str) -> list[int]:
        if self.special.search(piece):
            return self.encoding.encode(piece, allowed_special="all")
        return self.encoding.encode_ordinary(piece)

    def _forget(self) -> None:
        self.place: dict[int, int] = {}
        self.first = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice's texts, and where each text's ids begin and end."""
        starts = piece_starts(texts)
        ends = np.append(starts[1:], len(texts.data))
        keys, sample, which = np.unique(word_keys(texts.data, starts, ends), return_index=True, return_inverse=True)
        if len(self.place) > REMEMBERED_PIECES:
            self._forget()
        known = np.fromiter(map(self.place.get, keys.tolist(), repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(known < 0)
        if len(new):
            data = texts.data.tobytes()
            pieces = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())]
            found = list(map(self._encode, pieces))
            known[new] = np.arange(len(new)) + len(self.place)
            self.place.update(zip(keys[new].tolist(), known[new].tolist()))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.first = np.append(self.first, self.first[-1] + np.cumsum(lengths))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())))
        piece = known[which]
        lengths = self.first[piece + 1] - self.first[piece]
        after = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.first[piece] - (after - lengths), lengths) + np.arange(after[-1] if len(after) else 0)]
        return ids, np.append(0, after)[np.searchsorted(starts, texts.offsets)]


def piece_starts(texts: Texts) -> np.ndarray:
    """Where pieces begin: at each text, and at white space that follows a word.

    White space outside ASCII may join the white space after it, so a piece
    begins only after a character that surely is none: ASCII, or one of two
    bytes from U+00C0 on.
    """
    data, n = texts.data, len(texts.data)
    if n == 0:
        return np.zeros(0, np.int64)
    space = WHITE_SPACE[data]
    begins = np.zeros(n + 1, bool)
    begins[1:n] = space[1:] & ~space[:-1] & (data[:-1] < 0x80)
    wide = np.zeros(n, bool)
    wide[2:] = space[2:] & (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    begins[:n] |= wide
    begins[texts.offsets] = True
    return np.flatnonzero(begins[:n])


@cache
def piece_ids(tokenizer_file: str) -> PieceIds:
    """This worker's tokenizer for a file, opened once."""
    return PieceIds(tokenizer_file)
