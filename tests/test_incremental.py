"""Merges into the month-partitioned stored fact."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.operators.stored_table import StoredTable
from farebox.plans.fact_store import fact_table, read_fact, upsert_fact, write_fact
from farebox.sources.tables import OPEN_FILES, several_open_files


def _files(path: str, month: str) -> set[str]:
    return set(glob.glob(os.path.join(path, f"pickup_month={month}", "*.parquet")))


def test_upsert_updates_inserts_and_adds_columns(spark, fact):
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    write_fact(fact.where(F.col("service_type") == "Green"), path)
    feb_before = _files(path, "2019-02-01")
    jan_green = fact.where(F.col("service_type") == "Green").orderBy("pickup_datetime").first()
    updated = fact.where(F.col("trip_id") == jan_green["trip_id"]).withColumn(
        "fare_amount", F.lit(Decimal("1.000")).cast(S.MONEY)
    )
    new_row = fact.where((F.col("service_type") == "Yellow") & (F.col("vendor_id") == 4))
    batch = updated.unionByName(new_row).withColumn("pickup_hour", F.hour("pickup_datetime"))
    upsert_fact(spark, path, batch)
    out = {r["trip_id"]: r for r in read_fact(spark, path).collect()}
    assert out[jan_green["trip_id"]]["fare_amount"] == Decimal("1.000")
    assert out[jan_green["trip_id"]]["pickup_hour"] == 10
    assert len(out) == 3
    untouched = [r for r in out.values() if r["trip_id"] not in {jan_green["trip_id"]} and r["service_type"] == "Green"]
    assert all(r["pickup_hour"] is None for r in untouched)
    assert _files(path, "2019-02-01") == feb_before


class Stopped(Exception):
    pass


def stop_at(monkeypatch, step: str, after: int) -> None:
    """Let the table's ``step`` fail once it has run ``after`` times; a write fails when half of its rows are out."""
    real, calls = getattr(StoredTable, step), []

    def fail(self, *args):
        calls.append(args)
        if len(calls) <= after:
            return real(self, *args)
        if step == "_write":
            monkeypatch.undo()
            real(self, args[0].where(F.xxhash64("trip_id") % 2 == 0), args[1])
        raise Stopped

    monkeypatch.setattr(StoredTable, step, fail)


STEPS = [("_swap_in", 0), ("_put_note", 0), ("_write", 0), ("_put_note", 1)]


@pytest.mark.parametrize("step, after", STEPS)
def test_a_refresh_outlasts_a_merge_that_stopped(spark, fact, monkeypatch, step, after):
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    write_fact(fact.withColumn("fare_amount", F.lit(Decimal("1.000")).cast(S.MONEY)), path)
    stop_at(monkeypatch, step, after)
    with pytest.raises(Stopped):
        upsert_fact(spark, path, read_fact(spark, path))
    monkeypatch.undo()
    write_fact(fact, path)
    upsert_fact(spark, path, fact.limit(1))
    assert sorted(map(str, read_fact(spark, path).collect())) == sorted(map(str, fact.collect()))


@pytest.mark.parametrize("first", [True, False])
def test_a_refresh_that_stopped_half_way_leaves_no_half_table(spark, fact, monkeypatch, first):
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    if not first:
        write_fact(fact.limit(1), path)
    stop_at(monkeypatch, "_write", 0)
    with pytest.raises(Stopped):
        write_fact(fact, path)
    monkeypatch.undo()
    fact_table(spark, path).finish_interrupted()
    assert read_fact(spark, path).count() == (0 if first else fact.count())


def test_a_late_row_rewrites_its_bucket_alone(spark, fact):
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    january = fact.where(F.col("pickup_datetime") < datetime(2019, 2, 1))
    fact_table(spark, path, 8).replace(january)
    before = set(glob.glob(f"{path}/*/*/*.parquet"))
    upsert_fact(spark, path, january.limit(1))
    assert len(before) > 1 and len(before - set(glob.glob(f"{path}/*/*/*.parquet"))) == 1


def test_an_unreadable_table_is_never_replaced(spark, fact):
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    upsert_fact(spark, path, fact)
    files = sorted(glob.glob(f"{path}/*/*.parquet"))
    for f in files:
        with open(f, "wb") as out:
            out.write(b"PAR1")  # corrupted for this test
    with pytest.raises(Exception):
        upsert_fact(spark, path, fact.limit(1))
    assert sorted(glob.glob(f"{path}/*/*.parquet")) == files


def test_rows_without_a_pickup_month_survive_a_merge(spark, fact):
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    timeless = fact.withColumn("pickup_datetime", F.lit(None).cast("timestamp_ntz"))
    upsert_fact(spark, path, timeless)
    n = read_fact(spark, path).count()
    upsert_fact(spark, path, timeless.limit(1).withColumn("trip_id", F.lit("new")))
    assert read_fact(spark, path).count() == n + 1


def test_rows_are_stored_where_they_are(spark, tmp_path):
    """Neither a shuffle nor a sort comes between the rows and their months' files."""
    rows = spark.range(0, 400, 1, 4).selectExpr("id as trip_id", "timestamp_ntz'2019-01-01' + make_dt_interval(id % 50) as at")
    table = StoredTable(spark, f"{tmp_path}/trips", "trip_id", "at")
    table.replace(rows)
    files = table.stored().select("pickup_month", "_metadata.file_name").distinct()
    assert sorted(r["count"] for r in files.groupBy("pickup_month").count().collect()) == [4, 4]
    assert table.read().exceptAll(rows).count() == 0 and table.read().count() == 400
    with several_open_files(spark):
        assert spark.conf.get(OPEN_FILES) == "64"
    assert spark.conf.get(OPEN_FILES) == "0"
