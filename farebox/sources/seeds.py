"""Zone and payment-type lookups.

Lookups are read with a declared schema and no NULL markers: texts such as
``NA`` and ``N/A`` are real zone names and must never become NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import strict_int
from farebox.schemas import PAYMENT_LOOKUP, ZONE_LOOKUP


def read_lookup_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV lookup with a header under a declared schema, keeping ``NA`` as text."""
    return (
        spark.read.option("header", True)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def zone_lookup(zones: DataFrame) -> DataFrame:
    """Typed zone lookup: ``locationid`` as int, names copied verbatim."""
    return zones.select(
        strict_int("locationid").alias("locationid"),
        F.col("borough").cast("string"),
        F.col("zone").cast("string"),
        F.col("service_zone").cast("string"),
    )


def payment_lookup(payments: DataFrame) -> DataFrame:
    """Typed payment lookup: ``payment_type`` as int, description copied."""
    return payments.select(
        strict_int("payment_type").alias("payment_type"),
        F.col("description").cast("string"),
    )


__all__ = ["PAYMENT_LOOKUP", "ZONE_LOOKUP", "payment_lookup", "read_lookup_csv", "zone_lookup"]
