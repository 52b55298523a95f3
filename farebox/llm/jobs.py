"""One function per corpus job: (spark, tables folder) to the job's full result."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import filter_audit, fingerprints, licences, manifest, ngram_join, packing, partition_search, piece_codec, quality, repeats, search, secret_spans, sharding
from farebox.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with the sequence and offset each is packed at."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """A model learned from the labelled rows outside the held-out fifth."""
    return quality.train_quality(docs, labels.where(~held_out()))


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a fixed fifth of the labels is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard on which each document is stored."""
    return sharding.place(read_table(spark, tables_dir, "documents").select("doc_id", "source", "n_chars"), ["doc_id"], SHARDS)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of a copy whose last quarter is replaced."""
    return fingerprints.fingerprint_edits(read_table(spark, tables_dir, "documents"))


def licence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and wordings in each document: how many, where, and which."""
    found = licences.scan_licences(read_table(spark, tables_dir, "documents"))
    base = F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_distinct(F.concat("phrases.label", "wordings.label")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("wordings.share"), F.lit(0.0))).alias("score"),
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the patterns' finds, and all places."""
    docs = read_table(spark, tables_dir, "documents")
    found = secret_spans.find_secrets(docs, secret_spans.train_secrets(docs))
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_spans.KINDS[:3]), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the rest."""
    return repeats.removal_report(read_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to the text."""
    return piece_codec.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def related_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match best, by BM25, each document whose id is divisible by 100."""
    docs = read_table(spark, tables_dir, "documents")
    return search.top_documents(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document against one root, and whether a third of them, lower-cased, are found out."""
    docs = read_table(spark, tables_dir, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    seen = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = docs.select("doc_id", "lang", manifest.leaf_digest(*values, F.col("text")).alias("leaf"), manifest.leaf_digest(*values, seen).alias("seen"))
    built = manifest.build_manifest(rows, "lang", "doc_id", "leaf")
    root = F.lit(built.root).cast("string")
    proven = manifest.proofs(built).select("doc_id", "leaf", "subroot", root.alias("root"), manifest.siblings_digest("proof").alias("proof_sha256"), manifest.folded("seen", "proof").alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for each whose vec_id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return partition_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove at each step of every order, for each language."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
