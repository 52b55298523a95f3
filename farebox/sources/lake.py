"""The Parquet lake of monthly trip files: conversion from CSV, drift checks.

Each monthly source file becomes one Parquet object under its service's
prefix.  A month already in the lake is skipped, so reruns only convert what
is missing; a month whose source is missing or unreadable is reported as
failed without stopping the others and leaves nothing in the lake.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.raw_load import load_by_name
from farebox.sources.tables import file_exists, write_one_file

SOURCE_NAME = "{service}_tripdata_{year:04d}-{month:02d}.csv.gz"
OBJECT_KEY = "{service}/{service}_tripdata_{year:04d}-{month:02d}.parquet"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("service_type", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header; gzip is chosen by the file extension.

    Values are read as text exactly as written (no white space trimmed, no
    NULL markers beyond empty fields) and, with a schema, cast by column
    name rather than by position.  Malformed input fails the read.
    """
    df = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    return load_by_name(df, schema) if schema is not None else df


@dataclass(frozen=True)
class Month:
    service: str
    year: int
    month: int

    @property
    def key(self) -> str:
        return OBJECT_KEY.format(service=self.service, year=self.year, month=self.month)

    def source(self, template: str) -> str:
        return template.format(service=self.service, year=self.year, month=self.month)


def convert_month(spark: SparkSession, source: str, target: str, schema: T.StructType) -> int:
    """Convert one CSV source to one Parquet file named ``target``; return its data lines.

    The rows are counted as they are written.  A source that can't be read to its end
    leaves nothing in the lake.
    """
    written = Observation()
    write_one_file(read_csv(spark, source, schema).observe(written, F.count(F.lit(1)).alias("rows")), target)
    return written.get["rows"]


LOG_SCHEMA = "object_key string, slice_id long, row_count long"


def ingest(
    spark: SparkSession,
    manifest: DataFrame,
    listing: DataFrame | None,
    source_dir: str,
    lake_dir: str,
    schemas: dict[str, T.StructType],
    source_template: str = SOURCE_NAME,
    parallel_months: int = 8,
    log: str | None = None,
) -> DataFrame:
    """Convert every pending manifest month and report each month's outcome.

    ``manifest`` has ``service_type``, ``year``, ``month`` and
    ``object_key``; ``listing`` has the lake's object ``key``s.  A month is
    landed when its exact key is listed or its object exists under
    ``lake_dir``; landed months are ``skipped``.  The others are converted
    one Spark job per month, up to ``parallel_months`` at a time: ``loaded``
    with the number of data lines, or ``failed`` when the source is missing
    or unreadable.  The report has one row per manifest month.  The rows written to
    each object are added to the table ``log``, from which ``conversion_check`` finds
    months to convert again.
    """
    listed = F.lit(False)
    if listing is not None:
        keys = listing.select(F.col("key").alias("object_key")).distinct()
        manifest, listed = manifest.join(keys.withColumn("listed", F.lit(True)), "object_key", "left"), F.col("listed")
    rows = manifest.select("service_type", "year", "month", listed.alias("listed")).orderBy("service_type", "year", "month").collect()

    def one(r) -> tuple:
        m = Month(r["service_type"], int(r["year"]), int(r["month"]))
        target = f"{lake_dir}/{m.key}"
        if r["listed"] or file_exists(spark, target):
            return (m.service, m.year, m.month, m.key, "skipped", None)
        source = f"{source_dir}/{m.source(source_template)}"
        if not file_exists(spark, source):
            return (m.service, m.year, m.month, m.key, "failed", None)
        try:
            n = convert_month(spark, source, target, schemas[m.service])
        except Exception:  # any read or cast failure marks only this month
            return (m.service, m.year, m.month, m.key, "failed", None)
        if log:
            written = time.time_ns()
            write_one_file(spark.createDataFrame([(m.key, written, n)], LOG_SCHEMA), f"{log}/{m.service}-{written}.parquet")
        return (m.service, m.year, m.month, m.key, "loaded", n)

    # A gzip file is one task, so months are converted as concurrent Spark
    # jobs: the cluster works on several months at once.
    with ThreadPoolExecutor(max_workers=max(1, parallel_months)) as pool:
        report = list(pool.map(one, rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def conversion_check(source_files: DataFrame, listing: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the rows of each source file with what the converter says it wrote.

    ``source_files`` has one row for each line of every file, with its
    ``source_file``.  No object is read.  ``status`` is ``missing`` if the expected
    object isn't listed, ``unknown`` without log rows, else ``complete``, ``short`` or
    ``excess``.  A log row that was stored twice counts once.
    """
    name = F.col("source_file")
    key = F.concat(F.substring_index(name, "_", 1), F.lit("/"), F.regexp_replace(name, r"\.csv\.gz$", ".parquet"))
    files = source_files.groupBy("source_file").agg(F.count(F.lit(1)).alias("source_rows")).withColumn("object_key", key)
    written = log.select("object_key", "slice_id", "row_count").distinct().groupBy("object_key").agg(F.sum("row_count").alias("written_rows"))
    listed = listing.select(F.col("key").alias("object_key")).distinct().withColumn("listed", F.lit(True))
    n, found = F.col("source_rows"), F.col("written_rows")
    status = (
        F.when(F.col("listed").isNull(), "missing").when(found.isNull(), "unknown")
        .when(found == n, "complete").when(found < n, "short").otherwise("excess")
    )
    return files.join(written, "object_key", "left").join(listed, "object_key", "left").select(
        "source_file", "object_key", "source_rows", "written_rows", status.alias("status")
    )


# ------------------------------------------------------------------ files of several layouts


def file_schemas(spark: SparkSession, paths: list[str]) -> dict[str, T.StructType]:
    """The columns of each Parquet file, from its footer."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        return dict(zip(paths, pool.map(lambda p: spark.read.parquet(p).schema, paths)))


def with_columns_of(df: DataFrame, target: T.StructType) -> DataFrame:
    """The target's columns, matched by name ignoring case, as ``df`` stores them; those it lacks are NULL."""
    there = {c.lower(): c for c in df.columns}
    return df.select(*[
        F.col(f"`{there[f.name.lower()]}`").alias(f.name) if f.name.lower() in there else F.lit(None).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])


def read_layouts(spark: SparkSession, schemas: dict[str, T.StructType], shape: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Read files whose columns and types differ; None if there are none.

    Files of one layout are one scan, so columns are pruned and filters reach them.
    ``shape`` brings each scan to common columns and types.
    """
    layouts: dict[str, list[str]] = {}
    for path, schema in schemas.items():
        layouts.setdefault(schema.json(), []).append(path)
    scans = [shape(spark.read.schema(schemas[paths[0]]).parquet(*paths)) for paths in layouts.values()]
    return reduce(DataFrame.unionByName, scans) if scans else None


# ------------------------------------------------------------------ schema drift

DRIFT_SCHEMA = "source_file string, column string, kind string, expected_type string, found_type string"


def schema_drift(
    spark: SparkSession,
    schemas: dict[tuple[str, str], T.StructType],
    declared: dict[str, T.StructType],
) -> DataFrame:
    """Compare each file's columns with its service's declared schema.

    ``schemas`` has each file's columns by its service and name.  Names match
    ignoring case.  One row per file and mismatch: ``missing`` (declared, absent),
    ``extra`` (present, undeclared) or ``type``; ``column`` is the declared name, or
    the file's own for extras.
    """
    found_rows = [
        (name, service, f.name, f.dataType.simpleString())
        for (service, name), schema in schemas.items() for f in schema.fields
    ]
    declared_rows = [
        (svc, f.name, f.dataType.simpleString()) for svc, schema in declared.items() for f in schema.fields
    ]
    found = spark.createDataFrame(found_rows, "source_file string, service string, f_name string, found_type string")
    expected = spark.createDataFrame(declared_rows, "service string, e_name string, expected_type string")
    per_file = found.select("source_file", "service").distinct().join(expected, "service")
    cond = (
        (per_file["source_file"] == found["source_file"])
        & (F.lower(per_file["e_name"]) == F.lower(found["f_name"]))
    )
    both = per_file.alias("e").join(found.alias("f"), cond, "full_outer")
    kind = (
        F.when(F.col("f.f_name").isNull(), F.lit("missing"))
        .when(F.col("e.e_name").isNull(), F.lit("extra"))
        .when(F.col("e.expected_type") != F.col("f.found_type"), F.lit("type"))
    )
    return both.select(
        F.coalesce(F.col("e.source_file"), F.col("f.source_file")).alias("source_file"),
        F.coalesce(F.col("e.e_name"), F.col("f.f_name")).alias("column"),
        kind.alias("kind"),
        F.col("e.expected_type"),
        F.col("f.found_type"),
    ).where(F.col("kind").isNotNull())
