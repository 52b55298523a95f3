"""Licence texts found by matching statistics over known wordings.

Known wordings are joined in one generalised suffix automaton over words.  A text's
words are streamed through it; at each word the automaton knows the longest run
of words ending there that occurs in some wording.  Long runs of one wording
are chained in order, and a wording is reported where its chain covers enough of
it, so changed or missing words don't hide it.  Short phrases count only where
they stand whole.

A word is a run of ASCII letters and digits and non-ASCII characters, compared
with A-Z in lower case.  NULL and empty texts have no words and no finds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm.jobs_support import map_texts
from farebox.llm.text_arrays import Texts, mix, text_slices, words

#: Phrases that name a licence wherever they stand whole.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Opening or naming sentences of common licences and notices.
WORDINGS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache-2.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

RUN_WORDS = 4
GAP_WORDS = 8
COVERED_SHARE = 0.6

#: Bytes that part words: ASCII other than letters and digits.
GAPS = np.zeros(256, bool)
GAPS[:0x80] = True
GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = False


@dataclass
class State:
    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: (wording, position after its last word) of every place where this state's words end.
    ends: set[tuple[int, int]] = field(default_factory=set)


class Automaton:
    """The generalised suffix automaton of some word sequences."""

    def __init__(self, sequences: list[list[int]]):
        self.states = [State(0)]
        for number, sequence in enumerate(sequences):
            last = 0
            for position, word in enumerate(sequence):
                last = self._extend(last, word)
                self.states[last].ends.add((number, position + 1))
        for s in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[s.link].ends |= s.ends
        self.states[0].ends.clear()

    def _split(self, of: int, word: int, at: int) -> int:
        """The state for the words of ``of`` and ``word``, parted from longer ones if need be."""
        if self.states[at].length == self.states[of].length + 1:
            return at
        old = self.states[at]
        self.states.append(State(self.states[of].length + 1, old.link, dict(old.next)))
        new = old.link = len(self.states) - 1
        while of >= 0 and self.states[of].next.get(word) == at:
            self.states[of].next[word] = new
            of = self.states[of].link
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.states[last].next:
            return self._split(last, word, self.states[last].next[word])
        self.states.append(State(self.states[last].length + 1))
        new = len(self.states) - 1
        while last >= 0 and word not in self.states[last].next:
            self.states[last].next[word] = new
            last = self.states[last].link
        self.states[new].link = 0 if last < 0 else self._split(last, word, self.states[last].next[word])
        return new

    def stream(self, sequence: list[int]):
        """After each word: the state and length of the longest known run that ends there."""
        at, length = 0, 0
        for word in sequence:
            while at and word not in self.states[at].next:
                at = self.states[at].link
                length = self.states[at].length
            if word in self.states[at].next:
                at, length = self.states[at].next[word], length + 1
            yield at, length


class Licences:
    """Known phrases and wordings, ready to be searched for."""

    def __init__(self, phrases: dict[str, str], wordings: dict[str, str]):
        self.labels = [*phrases.values(), *wordings.values()]
        known = text_slices(pa.array([*phrases, *wordings]))
        self.hashes = [h for t in known for h in self._by_row(t)]
        self.phrases = len(phrases)
        self.automaton = Automaton([h.tolist() for h in self.hashes])
        #: By state: the whole phrases that its words end with.
        self.whole: list[list[int]] = [[] for _ in self.automaton.states]
        for i, state in sorted(enumerate(self.automaton.states), key=lambda x: x[1].length)[1:]:
            own = [n for n, end in state.ends if n < self.phrases and end == len(self.hashes[n]) <= state.length]
            self.whole[i] = sorted({*self.whole[state.link], *own})
        self.pairs = np.unique(np.concatenate([self.pair(h) for h in self.hashes]))

    @staticmethod
    def pair(hashes: np.ndarray) -> np.ndarray:
        return mix(hashes[:-1] * np.uint64(3) + hashes[1:])

    @staticmethod
    def _by_row(texts: Texts) -> list[np.ndarray]:
        found = words(texts, GAPS, lower=True)
        return np.split(found.hashes, found.first[1:-1])

    def find(self, sequence: list[int], offset: int) -> tuple[list, list]:
        """Whole phrases as (first word, label), and long runs as (wording, its position, first word, words)."""
        whole, runs = [], []
        stream = list(self.automaton.stream(sequence))
        for i, (state, length) in enumerate(stream):
            for number in self.whole[state]:
                if len(self.hashes[number]) <= length:
                    whole.append((offset + i + 1 - len(self.hashes[number]), self.labels[number]))
            if length >= RUN_WORDS and (i + 1 == len(stream) or stream[i + 1][1] <= length):
                runs += [(number, end - length, offset + i + 1 - length, length) for number, end in self.automaton.states[state].ends if number >= self.phrases and end >= length]
        return whole, runs

    def chain(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Wordings covered well enough: (first word, word after the last, label, share)."""
        found = []
        for number in sorted({r[0] for r in runs}):
            chains: list[list[int]] = []  # position in the wording, in the text, first word, words covered
            for _, position, start, length in sorted((r for r in runs if r[0] == number), key=lambda r: (r[2], r[1])):
                best = [position + length, start + length, start, length]
                for at, end, first, covered in reversed(chains):
                    if start - end > GAP_WORDS + RUN_WORDS * 8:
                        break
                    if at <= position and end <= start <= end + GAP_WORDS and covered + length > best[3]:
                        best = [position + length, start + length, first, covered + length]
                chains.append(best)
            whole = len(self.hashes[number])
            best_at: dict[int, list[int]] = {}
            for c in chains:
                if c[3] >= COVERED_SHARE * whole and c[3] > best_at.get(c[2], [0] * 4)[3]:
                    best_at[c[2]] = c
            found += [(c[2], c[1], self.labels[number], c[3] / whole) for c in best_at.values()]
        return sorted(found)


def scan_licences(docs: DataFrame, phrases: dict[str, str] = PHRASES, wordings: dict[str, str] = WORDINGS) -> DataFrame:
    """Each document's licence phrases and wordings with their places, in words from 0.

    Returns doc_id, n_words, phrases (start, label) and wordings (start, end, label,
    share covered), both in text order.
    """
    place = pa.list_(pa.struct({"start": pa.int64(), "label": pa.string()}))
    span = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64(), "label": pa.string(), "share": pa.float64()}))
    known = Licences(phrases, wordings)

    def scan(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        found, n = words(texts, GAPS, lower=True), len(texts)
        # Only runs of word pairs that occur in some wording can hold a match.
        row = found.rows()
        hit = np.zeros(len(found) + 1, bool)
        if len(found) > 1:
            pairs = known.pair(found.hashes)
            at = np.minimum(np.searchsorted(known.pairs, pairs), len(known.pairs) - 1)
            hit[1:-1] = (known.pairs[at] == pairs) & (row[1:] == row[:-1])
        edge = np.flatnonzero(hit[1:] != hit[:-1])
        whole: list[list] = [[] for _ in range(n)]
        runs: list[list] = [[] for _ in range(n)]
        for a, b in zip(edge[::2].tolist(), (edge[1::2] + 1).tolist()):
            r = int(row[a])
            w, m = known.find(found.hashes[a:b].tolist(), a - int(found.first[r]))
            whole[r] += w
            runs[r] += m
        places = [[{"start": s, "label": x} for s, x in sorted(w)] for w in whole]
        spans = [[dict(zip(("start", "end", "label", "share"), x)) for x in known.chain(m)] if m else [] for m in runs]
        return {"doc_id": rows[0], "n_words": pa.array(found.counts(), pa.int64()), "phrases": pa.array(places, place), "wordings": pa.array(spans, span)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, phrases array<struct<start:long,label:string>>, wordings array<struct<start:long,end:long,label:string,share:double>>"
    return map_texts(docs, "text", ["doc_id"], scan, schema)
