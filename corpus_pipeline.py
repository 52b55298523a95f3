"""Prepare a document table for training: filter, deduplicate, clean and pack it.

Each stage takes (spark, docs, folder of tables) and gets all that the stage before
kept.  ``run`` writes every stage's result to shared storage and reads it back, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import jobs, ngram_join, packing, quality, repeats, secret_spans
from farebox.llm.jobs_support import stored
from farebox.sources.tables import read_table


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.good_texts(docs, model)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates."""
    first = ngram_join.similar_groups(docs).where("component_id = doc_id or doc_id is null").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document holds."""
    return measured(repeats.without_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark."""
    return measured(secret_spans.redacted(docs, secret_spans.train_secrets(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences, with their token ids."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality filter", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
