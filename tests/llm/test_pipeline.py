"""The corpus pipeline from end to end, on documents made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farebox.llm import search
from farebox.llm.token_ids import piece_ids
from farebox.llm.fingerprints import as_texts

GOOD = [" ".join(f"{w}{i % 7}" for w in ("river", "stone", "garden", "letter", "window", "morning")) + f" number{i} ends here quietly" for i in range(40)]
PASSAGE = " ".join(f"passage{i}" for i in range(30))
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, predicted string, `left` string, gone string"


@pytest.fixture
def tables(spark, tmp_path):
    """Good and bad texts, a near copy, a shared passage, a secret, NULL and empty texts; column names that clash."""
    texts = GOOD + ["spam spam $$$ buy"] * 80 + [None, ""] + [f"first {PASSAGE} told once more in full", f"another {PASSAGE} and other words"]
    texts += [GOOD[1] + " password: abcdefgh12345678"]  # an invented secret
    rows = [(i, t, "en", None, len(t or ""), "s", "p", "l", "g") for i, t in enumerate(texts)]
    labels = [(i, int(not (texts[i] or "").startswith("spam") and bool(texts[i]))) for i in range(len(rows))]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), rows


def test_every_stage_takes_effect_and_keeps_the_columns(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns, name
        path = f"{folder}/{name.replace(' ', '-')}"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    spam = {r[0] for r in rows if (r[1] or "").startswith("spam")}
    assert not spam & set(seen["quality filter"])
    assert set(range(40)) <= set(seen["quality filter"])
    told = [t for t in seen["repeated passages"].values() if t and PASSAGE in t]
    assert len(told) == 1
    assert not [t for t in seen["secrets"].values() if t and "abcdefgh12345678" in t]
    assert {r["doc_id"] for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()} == set(seen["secrets"])


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_an_empty_corpus_answers_no_query(spark):
    asked = spark.createDataFrame([(1, "some words")], "query_id long, text string")
    assert search.top_documents(asked.where(F.lit(False)).withColumnRenamed("query_id", "doc_id"), asked).collect() == []


def test_long_words_made_to_share_a_hash_keep_their_own_ids():
    # Of these two words, each letter is the other of the two; sums of powers can't tell them apart.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    coder = piece_ids(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, bounds = coder.encode(as_texts([one.encode(), other.encode()]))
    assert coder.encoding.decode(ids[: bounds[1]].tolist()) == one
    assert coder.encoding.decode(ids[bounds[1] :].tolist()) == other
