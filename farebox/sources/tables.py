"""Stored tables and the shared work folder.

Tables are Parquet folders.  Jobs that store intermediate relations write them
under a run folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so every executor can read them back and lineage
stays short even if executors are lost.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a private folder is made and registered
    as the checkpoint folder; on a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="farebox-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, under the shared root."""
    path = f"{checkpoint_root(spark)}/farebox-runs/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def _located(spark: SparkSession, path: str):
    """A path and the store that holds it, whichever Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a store that can't be asked raises."""
    store, target = _located(spark, path)
    return store.exists(target)


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the data files right in a folder, in order; a file stands for itself, and nothing for none."""
    store, target = _located(spark, folder)
    found = store.listStatus(target) if store.exists(target) else []
    return sorted(f.getPath().toString() for f in found if f.isFile() and f.getPath().getName()[0] not in "._")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    store, target = _located(spark, path)
    stream = store.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file."""
    store, target = _located(spark, path)
    stream = store.create(target, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def add_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a free name; whoever finds it finds it complete."""
    folder, _, name = path.rpartition("/")
    own = f"{folder}/_{name}-{uuid.uuid4().hex}"
    write_text(spark, own, text)
    store, target = _located(spark, path)
    if store.exists(target) or not store.rename(_located(spark, own)[1], target):
        raise FileExistsError(path)


def write_one_file(df: DataFrame, path: str) -> None:
    """Write ``df`` as one Parquet file with exactly this name, which must be free.

    The file is written in a folder of its own beside it and moved when complete, so
    a write that stops leaves nothing under the name.
    """
    spark = df.sparkSession
    folder, _, name = path.rpartition("/")
    own = f"{folder}/_writing-{uuid.uuid4().hex}"
    store, made = _located(spark, own)
    try:
        df.coalesce(1).write.parquet(own)
        part = next(f for f in files_in(spark, own) if f.endswith(".parquet"))
        if not store.rename(_located(spark, part)[1], _located(spark, path)[1]):
            raise OSError(f"{name} could not be moved to {path}")
    finally:
        store.delete(made, True)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces stored rows; Zstandard takes less room than Spark's default, for hex keys above all."""
    return df.write.mode("overwrite").option("compression", "zstd")


@contextmanager
def several_open_files(spark: SparkSession) -> Iterator[None]:
    """Let each writing task keep the files of many parts open, so that it needn't sort its rows by part in memory."""
    before = spark.conf.get(OPEN_FILES, "0")
    spark.conf.set(OPEN_FILES, "64")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` with the rows of ``df``."""
    writer = parquet_writer(df)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a folder with unpartitioned Parquet."""
    parquet_writer(df).parquet(path)


def store(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of what was written.

    Reading the stored table back cuts the lineage, so later steps restart from
    shared storage rather than recomputing the whole plan.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)
