"""Reading the source tables of the trip pipeline from a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.raw_load import load_green
from farebox.sources.seeds import payment_lookup, zone_lookup
from farebox.sources.tables import read_table


@dataclass(frozen=True)
class Sources:
    """Raw trip tables and lookups as stored in one folder of Parquet tables."""

    green: DataFrame
    yellow: DataFrame
    zones: DataFrame
    payments: DataFrame

    @property
    def green_loaded(self) -> DataFrame:
        """Typed raw green rows with valid times."""
        return load_green(self.green)

    @property
    def zone_lookup(self) -> DataFrame:
        return zone_lookup(self.zones)

    @property
    def payment_lookup(self) -> DataFrame:
        return payment_lookup(self.payments)


def read_sources(spark: SparkSession, tables_dir: str) -> Sources:
    """Scan ``green_trips``, ``yellow_trips``, ``taxi_zones`` and ``payment_types``."""
    return Sources(
        green=read_table(spark, tables_dir, "green_trips"),
        yellow=read_table(spark, tables_dir, "yellow_trips"),
        zones=read_table(spark, tables_dir, "taxi_zones"),
        payments=read_table(spark, tables_dir, "payment_types"),
    )
