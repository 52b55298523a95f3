"""Text quality as a logistic regression over hashed word n-grams.

A text's features are its words and word pairs, hashed into a fixed number of
buckets.  A "word" is a run of letters and digits or a run of punctuation, so
stray symbols count as words of their own.  Weights are learned by
follow-the-regularised-leader updates, which keep rare buckets at zero, on a
bounded sample of labelled texts.  A score is the sparse dot product of a text's
bucket counts and the weights.

NULL and empty texts have no features and get the score of the bias alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.jobs_support import map_texts
from farebox.llm.text_arrays import WHITE_SPACE, Texts, mix, range_hashes, runs_by_class, text_slices

BUCKETS = 1 << 20
SAMPLE_TEXTS = 6_000
PASSES = 3
KEEP_SCORE = 0.3
#: Stands for every pair of equal words, so that stuttering text shares a bucket.
SAME_WORD_TWICE = np.uint64(1)

#: White space, letters with digits and all non-ASCII characters, punctuation.
WORD_CLASSES = np.full(256, 2, np.uint8)
WORD_CLASSES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
WORD_CLASSES[WHITE_SPACE] = 0


@dataclass(frozen=True)
class Model:
    """Bucket weights and a bias."""

    weights: np.ndarray
    bias: float


def features(texts: Texts, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and word pair of the slice, and the text each is from."""
    starts, ends = runs_by_class(texts, WORD_CLASSES)
    hashes = range_hashes(texts.data, starts, ends)
    row = np.searchsorted(texts.offsets, starts, "right") - 1
    pairs = np.where(hashes[:-1] == hashes[1:], SAME_WORD_TWICE, mix(hashes[:-1] * np.uint64(3) + hashes[1:]))
    joined = row[:-1] == row[1:]
    pairs, rows = pairs[joined], np.concatenate([row, row[:-1][joined]])
    return (np.concatenate([hashes, pairs]) % np.uint64(buckets)).astype(np.int32), rows


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]], buckets: int = BUCKETS, passes: int = PASSES, rate: float = 0.3, l1: float = 0.05, l2: float = 1.0) -> Model:
    """Follow-the-regularised-leader updates over (buckets, values, label) examples.

    The last bucket is the bias.  Without examples every weight is zero.
    """
    z, n = np.zeros(buckets + 1), np.zeros(buckets + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(passes):
        for at, x, label in examples:
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    w = weights(slice(None)).astype(np.float32)
    return Model(w[:-1], float(w[-1]))


def train_quality(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, buckets: int = BUCKETS) -> Model:
    """Learn from ``labels`` (doc_id, quality 0 or 1) on at most ``sample_texts`` texts.

    The sample is the labelled rows with the smallest hashed doc_id, so it does
    not depend on how the tables are stored.  Rows without a label are ignored.
    """
    order = F.xxhash64("doc_id")
    sample = labels.select("doc_id", "quality").dropna().distinct().orderBy(order, "doc_id", "quality").limit(sample_texts)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def count(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        at, row = features(texts, buckets)
        keys, times = np.unique(row.astype(np.int64) * buckets + at, return_counts=True)
        ends = np.searchsorted(keys, np.arange(len(texts) + 1) * buckets)
        at, times = (keys % buckets).astype("<i4"), times.astype("<i4")
        cut = lambda a: pa.array([a[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:])], pa.binary())
        return {"doc_id": rows[0], "quality": rows[1], "at": cut(at), "times": cut(times)}

    kinds = {f.name: f.dataType.simpleString() for f in texts.schema}
    found = map_texts(texts, "text", ["doc_id", "quality"], count, f"doc_id {kinds['doc_id']}, quality {kinds['quality']}, at binary, times binary")
    examples = []
    for r in found.orderBy(order, "quality", "at").drop("doc_id").collect():
        at, times = np.frombuffer(r["at"], "<i4"), np.frombuffer(r["times"], "<i4")
        examples.append((np.append(at, buckets), np.append(times / np.sqrt(max(1, times.sum())), 1.0), r["quality"]))
    return learn(examples, buckets)


def text_scores(texts: Texts, model: Model) -> np.ndarray:
    """The score of each text of a slice."""
    at, row = features(texts, len(model.weights))
    total = np.bincount(row, model.weights[at], len(texts))
    total /= np.sqrt(np.maximum(1, np.bincount(row, minlength=len(texts))))
    return 1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35)))


def good_texts(docs: DataFrame, model: Model) -> DataFrame:
    """The rows whose text the model doesn't reject, with all their columns.

    Only the texts go to Python, and only a mark for each comes back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def good(text: pa.Array) -> pa.Array:
        parts = [text_scores(texts, shared.value) >= KEEP_SCORE for texts in text_slices(text)]
        return pa.array(np.concatenate([np.zeros(0, bool), *parts]))

    return docs.where(good("text"))


def score_quality(docs: DataFrame, model: Model, keep: list[str] = ["doc_id"]) -> DataFrame:
    """The ``keep`` columns of every row, its score from 0 to 1, and predicted 0 or 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: Texts, rows: list[pa.Array]) -> dict[str, pa.Array]:
        p = text_scores(texts, shared.value)
        return dict(zip(keep, rows)) | {"score": pa.array(p), "predicted": pa.array((p >= KEEP_SCORE).astype(np.int32))}

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return map_texts(docs, "text", keep, score, f"{kinds}, score double, predicted int")
