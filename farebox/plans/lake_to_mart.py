"""From a folder of monthly source files to the tested revenue mart, in one run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farebox import schemas as S
from farebox.plans.audits import source_freshness
from farebox.plans.build import Build, build_models
from farebox.plans.inputs import Sources
from farebox.sources.lake import file_schemas, ingest, read_layouts, with_columns_of
from farebox.sources.raw_load import split_rejects
from farebox.sources.tables import files_in, store, write_parquet


def load_raw(spark: SparkSession, lake_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load all monthly files of the lake into the raw green and yellow tables.

    Green rows without valid times go to ``rejects``, with their file and stored value.
    A service without files has an empty table.
    """
    def rows(service: str, declared, shape) -> DataFrame:
        found = read_layouts(spark, file_schemas(spark, files_in(spark, f"{lake_dir}/{service}")), shape)
        return found if found is not None else shape(spark.createDataFrame([], declared))

    rejects = rows("green", S.GREEN_LAKE, lambda df: split_rejects(df, checked=S.GREEN_TIMES)[1])
    write_parquet(rejects, f"{out_dir}/rejects")
    green = store(rows("green", S.GREEN_LAKE, lambda df: split_rejects(df, checked=S.GREEN_TIMES)[0]), f"{out_dir}/raw_green")
    yellow = store(rows("yellow", S.YELLOW_LAKE, lambda df: with_columns_of(df, S.YELLOW_LAKE)), f"{out_dir}/raw_yellow")
    return green, yellow


def source_files_to_mart(
    spark: SparkSession,
    manifest: DataFrame,
    source_dir: str,
    lake_dir: str,
    out_dir: str,
    zones: DataFrame,
    payments: DataFrame,
    as_of: datetime,
) -> Build:
    """Convert the months that the lake lacks, load both raw tables, build and test all models.

    A month whose file is missing or can't be read to its end is reported as failed and
    counts nowhere; all others go on.  Once its file is whole, the next run converts
    only that month.  Stored under ``out_dir`` beside the built relations:
    ``conversions`` (each month's outcome), ``conversion_log``, ``rejects``,
    ``freshness`` of the sources at ``as_of``, and the results of ``data_tests``.
    """
    schemas = {"green": S.GREEN_LAKE, "yellow": S.YELLOW_LAKE}
    report = ingest(spark, manifest, None, source_dir, lake_dir, schemas, log=f"{out_dir}/conversion_log")
    write_parquet(report, f"{out_dir}/conversions")
    green, yellow = load_raw(spark, lake_dir, out_dir)
    write_parquet(source_freshness(green, yellow, as_of), f"{out_dir}/freshness")
    build = build_models(spark, Sources(green, yellow, zones, payments), out_dir)
    write_parquet(build.data_tests(), f"{out_dir}/data_tests")
    return build
