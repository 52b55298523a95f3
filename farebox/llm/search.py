"""Exact top-k search by BM25 over sharded inverted indexes.

Each slice of documents is a shard with its own inverted index, stored as one row.
A posting list is split by blocks of neighbouring documents, and the highest term
frequency weight of each block is known.  A query adds up those maxima, weighted
by the term's rarity in the whole corpus, which bounds every document's score in a
block.  As in block-max WAND, documents are only scored where the bound reaches the
k-th best score so far, here for whole blocks at a time.  Global counts make scores
comparable, so merging the shards' best gives the exact result.

Words are runs of letters, digits and non-ASCII characters in lower case.  Documents
without words are never found, and queries without words find nothing.  Ties go to
the smaller doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.jobs_support import stored
from farebox.llm.licences import GAPS
from farebox.llm.text_arrays import Texts, text_slices, words

SHARD_BYTES = 16 << 20
BLOCK_DOCUMENTS = 32
#: Queries sent to all shards at once, in words.
QUERY_BLOCK_WORDS = 2_000_000
#: The index's arrays, which searches read where they lie in an Arrow batch.
POSTINGS = ["docs", "lengths", "terms", "rows", "counts"]
K1, B = 1.2, 0.75


def term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term, row) pairs in that order with their counts, and each row's words."""
    found = words(texts, GAPS, lower=True)
    row = found.rows()
    order = np.lexsort((row, found.hashes))
    term, row = found.hashes[order], row[order]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return term[at], row[at].astype(np.int32), np.diff(np.append(at, len(term))).astype(np.int32), found.counts()


def shards(column: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First row and ``term_counts`` of runs of texts of about ``shard_bytes``.

    Words are counted in small slices, which need far more memory than their counts.
    """
    held, size = [], 0
    for texts in text_slices(column):
        held.append((texts.first_row, *term_counts(texts)))
        size += len(texts.data)
        if size >= shard_bytes:
            yield joined(held)
            held, size = [], 0
    if held:
        yield joined(held)


def joined(parts: list[tuple]) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The counts of neighbouring slices as those of one."""
    first = parts[0][0]
    term, count, length = (np.concatenate([p[i] for p in parts]) for i in (1, 3, 4))
    row = np.concatenate([p[2] + np.int32(p[0] - first) for p in parts])
    order = np.argsort(term, kind="stable")
    return first, term[order], row[order], count[order], length


def build_index(docs: DataFrame) -> DataFrame:
    """One row a shard: documents, their lengths, and postings sorted by term and document."""

    def run(batches):
        for batch in batches:
            for first, term, row, count, length in shards(batch.column(1)):
                doc = batch.column(0).slice(first, len(length)).to_numpy().astype("<i8")
                parts = {"docs": doc, "lengths": length.astype("<i4"), "terms": term, "rows": row, "counts": count}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(doc)]), pa.array([int(length.sum())]), *(pa.array([p.tobytes()], pa.binary()) for p in parts.values())],
                    names=["n_docs", "n_words", *parts],
                )

    numbered = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return numbered.mapInArrow(run, "n_docs long, n_words long, docs binary, lengths binary, terms binary, rows binary, counts binary")


@dataclass
class Shard:
    """A shard's index in memory, with block maxima for the corpus's mean length."""

    docs: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    block_first: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    maxima: np.ndarray

    @classmethod
    def read(cls, row: dict[str, pa.Buffer], mean_length: float) -> Shard:
        docs, length = np.frombuffer(row["docs"], "<i8"), np.frombuffer(row["lengths"], "<i4")
        term, rows, count = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["rows"], np.int32), np.frombuffer(row["counts"], np.int32)
        weights = count * (K1 + 1) / (count + K1 * (1 - B + B * length[rows] / mean_length))
        first = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
        block = rows // BLOCK_DOCUMENTS
        change = np.ones(len(term), bool)
        change[1:] = block[1:] != block[:-1]
        change[first] = True
        starts = np.flatnonzero(change)
        maxima = np.maximum.reduceat(weights, starts) if len(starts) else weights
        return cls(docs, term[first], np.append(first, len(term)), rows, weights, np.searchsorted(starts, np.append(first, len(term))), np.append(starts, len(term)), block[starts], maxima)

    def best(self, terms: np.ndarray, rarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The shard's k best documents for a query and their scores."""
        at = np.searchsorted(self.terms, terms)
        known = np.flatnonzero(self.terms[np.minimum(at, len(self.terms) - 1)] == terms) if len(self.terms) else at[:0]
        at, rarity = at[known], rarity[known]
        lists, owner = spans(self.block_first[at], self.block_first[at + 1])
        bound = np.bincount(self.blocks[lists], rarity[owner] * self.maxima[lists], -(-len(self.docs) // BLOCK_DOCUMENTS))
        order = np.argsort(-bound)
        scores = np.zeros(len(self.docs))
        done, least, step = 0, 0.0, max(1, -(-2 * k // BLOCK_DOCUMENTS))
        while done < len(order) and bound[order[done]] > 0 and bound[order[done]] >= least * (1 - 1e-12):
            chosen = np.zeros(len(order), bool)
            chosen[order[done : done + step]] = True
            chosen &= (bound > 0) & (bound >= least * (1 - 1e-12))
            part = chosen[self.blocks[lists]]
            postings, of = spans(self.block_starts[lists[part]], self.block_starts[lists[part] + 1])
            scores += np.bincount(self.rows[postings], rarity[owner[part]][of] * self.weights[postings], len(scores))
            done += step
            step *= 4
            if len(scores) > k:
                least = np.partition(scores, -k)[-k]
        found = np.flatnonzero((scores > 0) & (scores >= least))
        found = found[np.lexsort((self.docs[found], -scores[found]))][:k]
        return self.docs[found], scores[found]


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges one after another, and which range each is from."""
    n = ends - starts
    owner = np.repeat(np.arange(len(n)), n)
    return np.arange(len(owner)) + (starts - (np.cumsum(n) - n))[owner], owner


def query_blocks(queries: DataFrame) -> list[tuple[int, int]]:
    """Ranges of query ids with a bounded number of characters each."""
    per_range = queries.groupBy(F.floor(F.col("query_id") / 10_000).alias("range")).agg(F.sum(F.length("text")).alias("size"), F.min("query_id").alias("low"), F.max("query_id").alias("high"))
    blocks: list[list[int]] = []
    for r in per_range.orderBy("range").toLocalIterator():
        if blocks and blocks[-1][2] + (r["size"] or 0) <= 6 * QUERY_BLOCK_WORDS:
            blocks[-1][1:] = [r["high"], blocks[-1][2] + (r["size"] or 0)]
        else:
            blocks.append([r["low"], r["high"], r["size"] or 0])
    return [(low, high) for low, high, _ in blocks]


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each of ``queries`` (query_id, text) its k best documents: query_id, rank, doc_id, score.

    A query counts each of its words as often as it holds it.  Queries go to the
    shards in blocks of bounded size, so neither side is ever gathered whole.
    """
    index = stored(build_index(docs), "search-index")
    n, total = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_words")).first())
    mean = max(1.0, total / max(1, n))
    spark, best = docs.sparkSession, None
    for low, high in query_blocks(queries):
        rows = queries.where(F.col("query_id").between(low, high)).select("query_id", "text").toArrow().combine_chunks()
        *query_terms, every_term = _query_terms(rows)
        every = spark.sparkContext.broadcast(every_term)
        asked = spark.sparkContext.broadcast((*query_terms, _rarity(index, every, n)))

        def search(batches, asked=asked, every=every):
            ids, first, term, times, rarity = asked.value
            for batch in batches:
                for i in range(len(batch)):
                    shard = Shard.read({c: batch[c][i].as_buffer() for c in POSTINGS}, mean)
                    found = [shard.best(every.value[term[a:b]], rarity[term[a:b]] * times[a:b], k) for a, b in zip(first[:-1], first[1:])]
                    query = np.repeat(np.array(ids, np.int64), [len(scores) for _, scores in found])
                    columns = [query, *(np.concatenate(c) for c in zip(*found))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "doc_id", "score"])

        part = index.select(*POSTINGS).mapInArrow(search, "query_id long, doc_id long, score double")
        best = part if best is None else best.union(part)
    if best is None:
        return spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 9)), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _query_terms(rows: pa.Table) -> tuple:
    """Query ids, where each one's terms begin, the terms' places in the list of all, and counts."""
    ids, first, terms, times = [], [0], [], []
    for chunk, text in zip(rows["query_id"].chunks, rows["text"].chunks):
        for texts in text_slices(text):
            term, row, count, _ = term_counts(texts)
            order = np.argsort(row, kind="stable")
            ids += chunk.slice(texts.first_row, len(texts)).to_pylist()
            first += (first[-1] + np.searchsorted(row[order], np.arange(1, len(texts) + 1))).tolist()
            terms.append(term[order])
            times.append(count[order])
    every, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]), return_inverse=True)
    return ids, first, place, np.concatenate([np.zeros(0, np.int32), *times]), every


def _rarity(index: DataFrame, every, n: int) -> np.ndarray:
    """The asked terms' inverse document frequencies in the whole corpus."""

    def count(batches):
        total = np.zeros(len(every.value), np.int64)
        for batch in batches:
            for row in batch.column(0):
                term = np.frombuffer(row.as_buffer(), np.uint64)
                total += np.searchsorted(term, every.value, "right") - np.searchsorted(term, every.value)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["term", "n"])

    held = np.zeros(len(every.value))
    counts = index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return np.log(1 + (n - held + 0.5) / (held + 0.5))
