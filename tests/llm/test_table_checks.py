"""Manifest, nearest neighbours and filter audit against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import filter_audit, jobs, manifest, partition_search

# Made up for the tests: repeats, NULLs, symbols, capitals, an empty and a long text.
WORDS = " ".join(f"word{i}" for i in range(210))
TEXTS = [WORDS, WORDS, None, "", "SHOUTED " * 250, WORDS + " #", "a b " * 150, WORDS.upper(), "Zoë ist\x0bhier", WORDS * 40]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, rank string"


def documents(n: int) -> list[tuple]:
    langs = ["en", "en", "en", None, "", "de"]
    return [(i * 7 % 1009, TEXTS[i % len(TEXTS)], langs[i % len(langs)], None if i % 5 == 0 else "web", i if i % 4 else None, "x") for i in range(n)]


@pytest.fixture
def tables(spark, tmp_path):
    def write(docs, labels=()):
        spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a list of digests, and each leaf's siblings from the bottom up."""
    nodes, under, proofs = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    proofs[leaf] += [nodes[j] for j in run if j != i]
        nodes, under = [sha("".join(nodes[i] for i in run)) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("n", [0, 1, 10, 700])
def test_manifest_proves_each_row_and_finds_changed_ones(spark, tables, n):
    docs = documents(n)
    got = {r["doc_id"]: r for r in jobs.dataset_manifest(spark, tables(docs)).collect()}
    trees = {}
    for d in sorted(docs):
        trees.setdefault(d[2], []).append(d)
    built = {lang: plain_tree([plain_leaf((d[0], d[3], d[2], d[4], d[1])) for d in rows]) for lang, rows in trees.items()}
    order = sorted(built, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = plain_tree([built[lang][0] for lang in order]) if docs else (None, [])
    assert len(got) == len(docs)
    for lang, rows in trees.items():
        for d, siblings in zip(rows, built[lang][1]):
            r = got[d[0]]
            assert (r["leaf"], r["subroot"], r["root"]) == (plain_leaf((d[0], d[3], d[2], d[4], d[1])), built[lang][0], root)
            assert r["proof_sha256"] == sha("".join(siblings + above[order.index(lang)]))
            changed = zlib.crc32(str(d[0]).encode()) % 3 == 0 and bool(re.search("[A-Z]", d[1] or ""))
            assert r["verified"] == (not changed) == (r["folded_root"] == root)


def test_manifest_counts_repeated_rows_and_rows_without_an_id(spark):
    rows = spark.createDataFrame([(1, "en")] * 20 + [(None, "en")] * 2, "doc_id long, lang string").withColumn("leaf", manifest.leaf_digest(F.col("doc_id"), F.col("lang")))
    built = manifest.build_manifest(rows, "lang", "doc_id", "leaf")
    leaves = [plain_leaf((None, "en"))] * 2 + [plain_leaf((1, "en"))] * 20
    assert built.root == plain_tree(leaves)[0]
    proven = manifest.proofs(built).select(manifest.folded("leaf", "proof").alias("root")).collect()
    assert [r["root"] for r in proven] == [built.root] * 22


def plain_audit(docs, labels):
    first, fails, marks = {}, [], {d: (q, t) for d, q, t in labels}
    for d in docs:
        first[d[1] or ""] = min(first.get(d[1] or "", math.inf), d[0])
    for d in docs:
        text = d[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < d[0]}
        fails.append((d[2] or "", {f for f in failed if failed[f]}, *marks.get(d[0], (0, 0))))
    out, total = {}, {}
    for part in {f[0] for f in fails}:
        rows = [f[1:] for f in fails if f[0] == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                redundant = sum(f in r[0] for r in rows) - len(gone)
                left = [r for r in left if f not in r[0]]
                total[part, f] = total.get((part, f), 0) + len(gone)
                out[part, order, step] = (len(left), len(gone), redundant, sum(r[0] == {f} for r in rows), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("n", [0, 3, 300])
def test_filter_audit_equals_running_every_order(spark, tables, n):
    docs = documents(n)
    labels = [(d[0], i % 2, int(i % 7 == 0)) for i, d in enumerate(docs) if i % 3]
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in jobs.filter_interactions(spark, tables(docs, labels)).collect()}
    assert got == plain_audit(docs, labels)


def test_only_texts_that_may_repeat_are_compared(spark):
    hashes = spark.range(3000).select(F.xxhash64(F.when(F.col("id") < 40, 0).otherwise(F.col("id"))).alias("h"), "id")
    kept = [r["id"] for r in hashes.where(filter_audit.may_repeat(hashes, "h")).collect()]
    assert set(range(40)) <= set(kept) and len(kept) < 400


def plain_nearest(rows, k):
    """Per query: the k best (score, id) by brute force."""
    good = {i: np.array(v, np.float64) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    return {q: sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q)[:k] for q in good if q % 20 == 0}


def test_nearest_vectors_in_a_small_table_are_exact(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 8).astype(float).tolist()) for i in range(200)]
    rows += [(i, [1.0] * 8) for i in range(200, 300)]
    rows += [(300, None), (320, [0.0] * 8), (340, [math.nan] + [1.0] * 7), (360, [math.inf] * 8), (380, [None] + [1.0] * 7)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {}
    for r in jobs.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    assert got == plain_nearest(rows, 20)


def test_no_vectors_have_no_neighbours(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert partition_search.nearest(empty, empty, "vec_id", "embedding").collect() == []


def test_learned_partitions_find_nine_tenths_of_the_neighbours(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + 0.6 * rng.normal(size=(4000, 24))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = partition_search.nearest(rows, rows.where("vec_id % 20 = 0"), "vec_id", "embedding").collect()
    near = x[::20].astype(np.float64) @ x.T.astype(np.float64)
    near[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = {(20 * q, i) for q, row in enumerate(np.argsort(-near, 1)[:, :20]) for i in row.tolist()}
    assert len(found) == 4000
    assert len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * 4000


def test_partitions_of_a_graph_are_balanced_and_keep_neighbours_together():
    rng = np.random.default_rng(1)
    x = (4 * np.eye(8)[np.arange(1024) % 8] + 0.1 * rng.normal(size=(1024, 8))).astype(np.float32)
    graph = partition_search.neighbour_graph(x)
    part = partition_search.balanced_partitions(graph, 3)
    assert set(np.bincount(part)) == {128}
    assert (part[graph] == part[:, None]).mean() > 0.8
