"""Streaming loads of lake files into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox import schemas as S
from farebox.sources.lake import file_schemas, read_layouts
from farebox.sources.raw_load import REJECT_COLUMN, REJECT_VALUE, typed_with_reasons
from farebox.sources.tables import file_exists
from farebox.streaming.sources import file_stream, run

BATCH_COLUMN = "load_batch"


def load_new_files(
    spark: SparkSession,
    lake_folder: str,
    table: str,
    checkpoint: str,
    schema=S.YELLOW_LAKE,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each new lake file's rows to the raw table exactly once.

    The file sink commits each micro-batch in its own log and the checkpoint
    records the files taken, so reruns add nothing and a restart after a stop
    neither loses nor doubles rows.
    """
    stream = file_stream(spark, lake_folder, schema, max_files_per_trigger)
    return run(stream.writeStream.format("parquet").outputMode("append"), checkpoint, table, once)


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The raw table a file-sink load wrote (committed files only)."""
    return spark.read.parquet(table)


def load_typed_green(
    spark: SparkSession,
    lake_folder: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load new green lake files into the typed raw green table by column name.

    The stream only tells which files are new; each is then read with its own columns
    and types, so layouts may change between files.  Rows whose non-NULL values fail
    conversion are written to ``quarantine`` with their file, the first failing column
    and its stored value.  Each micro-batch overwrites its own ``load_batch=<id>``
    folder in both tables, so a replayed batch rewrites the same rows instead of
    adding them.
    """
    arrivals = file_stream(spark, lake_folder, S.GREEN_LAKE, max_files_per_trigger).select("_metadata.file_path")

    def typed(df: DataFrame) -> DataFrame:
        return typed_with_reasons(df.withColumn("__file", F.col("_metadata.file_name")), S.GREEN_RAW, S.GREEN_CHECKED, keep=("__file",))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        files = [r["file_path"] for r in batch.distinct().collect()]
        marked = read_layouts(spark, file_schemas(spark, files), typed)
        if marked is None:
            return
        marked = marked.persist()
        good = marked.where(F.col(REJECT_COLUMN).isNull()).select(*S.GREEN_RAW.fieldNames())
        bad = marked.where(F.col(REJECT_COLUMN).isNotNull()).select(
            F.col("__file").alias("source_file"),
            F.col(REJECT_COLUMN).alias("failed_column"),
            F.col(REJECT_VALUE).alias("raw_value"),
        )
        good.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/{BATCH_COLUMN}={batch_id}")
        marked.unpersist()

    return run(arrivals.writeStream.foreachBatch(write_batch), checkpoint, once=once)


def read_batched(spark: SparkSession, table: str, schema) -> DataFrame:
    """A table written one ``load_batch`` folder per micro-batch, without that column; empty if nothing was loaded."""
    if not file_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*schema.fieldNames())
