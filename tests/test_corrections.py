"""Corrections of a stored build, and builds that go live only when sound."""

from __future__ import annotations

import glob
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from farebox.plans import corrections, jobs
from farebox.plans import models as M
from farebox.plans.fact_store import fact_table, mart_table, refresh_mart, write_fact
from tests.fixtures import edge_sources, ns

FILE = "yellow_tripdata_2019-01.csv.gz"


def same(a, b) -> bool:
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def files(path) -> set:
    return set(glob.glob(f"{path}/*/*.parquet"))


@pytest.fixture
def build(spark, tmp_path):
    """A stored fact and mart of some sources."""

    def make(src, buckets=1):
        fact, mart = fact_table(spark, f"{tmp_path}/fact", buckets), mart_table(spark, f"{tmp_path}/mart")
        fact.replace(jobs.fact(src))
        refresh_mart(fact, mart)
        return fact, mart

    return make


def in_line(fact, mart, src) -> bool:
    wanted = jobs.fact(src)
    return same(wanted, fact.read()) and same(M.zone_revenue_mart(wanted), mart.read())


@pytest.mark.parametrize("buckets", [1, 3])
def test_a_reissue_replaces_the_first_version_everywhere(spark, tmp_path, build, buckets):
    src = edge_sources(spark)
    # The first version alone has a trip in 2088, so that month must go as a whole.
    stray = src.yellow.limit(1).withColumn("tpep_pickup_datetime", F.lit(ns("2088-05-01 00:00:00"))).withColumn("source_file", F.lit(FILE))
    first = src.yellow.unionByName(stray)
    reissue = src.yellow.where(F.col("source_file") == FILE).withColumn("total_amount", F.lit(60.0))
    fact, mart = build(replace(src, yellow=first), buckets)
    corrections.store_raw(src.green, f"{tmp_path}/raw/green")
    corrections.store_raw(first, f"{tmp_path}/raw/yellow")
    load = lambda n: corrections.reload_file(f"{tmp_path}/raw", "yellow", reissue, src, fact, mart, f"{tmp_path}/work-{n}").collect()
    changes = load(1)
    gone = [r for r in changes if r["revenue_month"] == date(2088, 5, 1)]
    assert [(r["trips_before"], r["trips_after"], r["revenue_after"]) for r in gone] == [(1, 0, None)]
    assert all(r["revenue_after"] == 60 * r["trips_after"] for r in changes if r["trips_after"])
    after = replace(src, yellow=src.yellow.where(F.col("source_file") != FILE).unionByName(reissue))
    assert in_line(fact, mart, after)
    before = files(fact.path) | files(mart.path)
    assert load(2) == [] and files(fact.path) | files(mart.path) == before
    # A month that was emptied can be filled again.
    late = fact.read().limit(1).withColumn("trip_id", F.lit("late")).withColumn("pickup_datetime", F.lit("2088-05-02").cast("timestamp_ntz"))
    fact.merge(late, lambda stored, new: stored.unionByName(new))
    assert fact.read().where("year(pickup_datetime) = 2088").select("trip_id").collect() == [("late",)]


def test_a_reissue_must_be_one_file(spark, tmp_path, build):
    src = edge_sources(spark)
    fact, mart = build(src)
    for rows in (src.yellow.limit(0), src.yellow.withColumn("source_file", F.col("payment_type").cast("string"))):
        with pytest.raises(ValueError):
            corrections.reload_file(f"{tmp_path}/raw", "yellow", rows, src, fact, mart, f"{tmp_path}/work")


def renamed(src):
    """Zone 57 gets a new name and zone 1 is gone."""
    zones = src.zones.where("locationid <> 1")
    return replace(src, zones=zones.withColumn("zone", F.when(F.col("locationid") == 57, "Ferry Pier").otherwise(F.col("zone"))))


def test_a_new_zone_lookup_reaches_old_trips(spark, tmp_path, build):
    src = edge_sources(spark)
    fact, mart = build(src)
    M.dim_zones(src.zone_lookup).write.parquet(f"{tmp_path}/zones")
    apply = lambda edition: corrections.change_zones(edition, f"{tmp_path}/zones", fact, mart, f"{tmp_path}/work")
    new = renamed(src)
    assert apply(new.zone_lookup)
    assert in_line(fact, mart, new) and same(M.dim_zones(new.zone_lookup), spark.read.parquet(f"{tmp_path}/zones"))
    before = files(fact.path) | files(mart.path)
    assert apply(new.zone_lookup) == set() and files(fact.path) | files(mart.path) == before
    with pytest.raises(ValueError):
        apply(new.zone_lookup.union(new.zone_lookup))


def test_a_correction_that_stopped_before_the_mart_is_completed(spark, tmp_path, build, monkeypatch):
    src = edge_sources(spark)
    fact, mart = build(src)
    M.dim_zones(src.zone_lookup).write.parquet(f"{tmp_path}/zones")
    new = renamed(src)
    apply = lambda: corrections.change_zones(new.zone_lookup, f"{tmp_path}/zones", fact, mart, f"{tmp_path}/work")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(corrections, "correct_mart", stop)
        with pytest.raises(RuntimeError):
            apply()
    assert not in_line(fact, mart, new)
    apply()
    assert in_line(fact, mart, new)
