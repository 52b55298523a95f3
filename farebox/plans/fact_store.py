"""The stored trip fact: contract-checked writes, upserts and schema evolution.

The fact lives in a Parquet folder partitioned by pickup month.  Writes check
the declared contract first and write nothing on a violation; merges rewrite
only the months a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.operators.incremental import upsert
from farebox.operators.quality import assert_contract, contract_violations
from farebox.operators.stored_table import MONTH, StoredTable, in_months
from farebox.plans.models import zone_revenue_mart


def fact_table(spark: SparkSession, path: str, buckets: int = 1) -> StoredTable:
    """The stored fact: one row for each trip, by pickup month."""
    return StoredTable(spark, path, "trip_id", "pickup_datetime", S.FACT_CONTRACT.fieldNames(), buckets)


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the stored fact after checking the 27-column contract."""
    assert_contract(fact, S.FACT_CONTRACT)
    fact_table(fact.sparkSession, path).replace(fact)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact in contract column order, then any columns added later."""
    table = fact_table(spark, path)
    return table.read() if table.exists() else spark.createDataFrame([], S.FACT_CONTRACT)


def upsert_fact(spark: SparkSession, path: str, batch: DataFrame) -> list:
    """Merge fact rows on ``trip_id``: matches are replaced, the rest inserted, nothing deleted.

    Only the pickup months present in the batch are rewritten, and returned; other
    months keep their files untouched.  A batch may add columns (NULL on older rows)
    but may not drop or retype contract columns.
    """
    declared = [c for c in S.FACT_CONTRACT.fieldNames() if c in batch.columns]
    assert_contract(batch.select(*declared), S.FACT_CONTRACT)
    return fact_table(spark, path).merge(batch, lambda stored, new: upsert(stored, new, "trip_id"))


def mart_table(spark: SparkSession, path: str) -> StoredTable:
    """The stored monthly revenue mart, by revenue month."""
    return StoredTable(spark, path, "pickup_zone", "revenue_month")


def refresh_mart(fact: StoredTable, mart: StoredTable, months: list | None = None) -> None:
    """Bring the revenue mart in line with the stored fact; only ``months`` of it, if given.

    A month is computed anew from its trips, so a replaced trip's old figures go.
    """
    if months is None or not mart.exists():
        mart.replace(zone_revenue_mart(fact.read()))
    elif months:
        changed = zone_revenue_mart(fact.stored().where(in_months(months)))
        mart.merge(changed, lambda stored, new: new, months)


def check_candidate(spark: SparkSession, candidate: DataFrame) -> DataFrame:
    """Every way ``candidate``'s schema breaks the declared fact contract."""
    return contract_violations(spark, candidate.schema, S.FACT_CONTRACT)


def partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Rows, files and bytes per stored pickup month, to watch the partitioning.

    File names and sizes come from Spark's ``_metadata`` column, so only the
    partition column and the metadata are read, not the data columns.
    """
    stored = spark.read.parquet(path)
    per_file = stored.groupBy(
        F.col(MONTH),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("bytes"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(F.col(MONTH).alias("pickup_month")).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )
