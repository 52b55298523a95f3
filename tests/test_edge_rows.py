"""The trip model on hand-built rows whose outcome is known."""

from __future__ import annotations

import hashlib
from datetime import date, datetime
from decimal import Decimal

from farebox.plans import jobs, reports
from farebox.plans import models as M
from tests.fixtures import edge_sources


def test_fact_keeps_one_row_per_key_with_durations(spark):
    src = edge_sources(spark)
    rows = {
        (r["service_type"], r["vendor_id"], r["pickup_datetime"]): r
        for r in jobs.fact(src).collect()
    }
    assert len(rows) == 5
    r1 = rows[("Green", 1, datetime(2019, 1, 5, 10, 0, 59))]
    assert r1["fare_amount"] == Decimal("10.500") and r1["trip_duration_minutes"] == 1
    assert r1["pickup_zone"] == "Corona"
    assert r1["trip_id"] == hashlib.md5(b"1-2019-01-05 10:00:59-56-Green").hexdigest()
    r3 = rows[("Yellow", 1, datetime(2019, 1, 5, 10, 0, 59))]
    assert r3["trip_duration_minutes"] == 10
    r4 = rows[("Green", 2, datetime(2019, 1, 31, 23, 59, 59))]
    assert r4["trip_duration_minutes"] == 11
    assert (r4["payment_type"], r4["payment_type_description"]) == (0, "Unknown")
    r6 = rows[("Yellow", 5, datetime(2019, 2, 1))]
    assert r6["trip_duration_minutes"] == -2 and r6["pickup_zone"] is None
    assert (r6["payment_type"], r6["payment_type_description"]) == (9, "Unknown")
    r8 = rows[("Yellow", 4, datetime(2019, 1, 10, 12))]
    assert r8["fare_amount"] == Decimal("21.000") and r8["trip_duration_minutes"] == 30


def test_surrogate_key_format(spark):
    from farebox.functions.keys import surrogate_key

    df = spark.createDataFrame(
        [(1, datetime(2019, 1, 1, 10, 0, 59), 7, "Green")],
        "v int, p timestamp_ntz, z int, s string",
    )
    assert df.select(surrogate_key("v", "p", "z", "s")).first()[0] == "98106e7fade3699e88e3300abe63819c"


def test_mart_merges_shared_zone_names(spark):
    src = edge_sources(spark)
    mart = M.zone_revenue_mart(jobs.fact(src))
    got = {
        (r["pickup_zone"], r["revenue_month"], r["service_type"]): (r["revenue_monthly_fare"], r["total_monthly_trips"])
        for r in mart.collect()
    }
    assert got == {
        ("Corona", date(2019, 1, 1), "Green"): (Decimal("15.000"), 2),
        ("Corona", date(2019, 1, 1), "Yellow"): (Decimal("7.250"), 1),
        ("Newark Airport", date(2019, 1, 1), "Yellow"): (Decimal("21.000"), 1),
        ("Unknown Zone", date(2019, 2, 1), "Yellow"): (Decimal("-5.000"), 1),
    }


def test_lake_report_counts_every_raw_row(spark):
    src = edge_sources(spark)
    report = reports.lake_location_revenue(src.green, src.yellow)
    got = {(r["revenue_zone"], r["revenue_month"], r["service_type"]): r["revenue_monthly_fare"] for r in report.collect()}
    assert got == {
        (56, datetime(2019, 1, 1), "green"): 112.5,
        (57, datetime(2019, 1, 1), "green"): 4.5,
        (56, None, "green"): 1.0,
        (56, datetime(2019, 1, 1), "yellow"): 7.25,
        (1, datetime(2019, 1, 1), "yellow"): 41.0,
        (999, datetime(2019, 2, 1), "yellow"): -5.0,
    }


def test_vendor_dimension_names_known_ids_only(spark):
    src = edge_sources(spark)
    got = {r["vendor_id"]: r["vendor_name"] for r in M.dim_vendors(jobs.fact(src)).collect()}
    assert got == {
        1: "Creative Mobile Technologies",
        2: "VeriFone Inc.",
        4: "Unknown/Other",
        5: None,
    }


def test_dev_window_keeps_january_pickups(spark):
    src = edge_sources(spark)
    fact = jobs.fact(src, window=M.DEV_WINDOW)
    assert {r["pickup_datetime"].month for r in fact.collect()} == {1}
    assert fact.count() == 4


def test_rejected_row_is_quarantined_with_first_failing_column(spark):
    from farebox.sources.raw_load import green_rejects

    rows = green_rejects(edge_sources(spark).green).collect()
    assert [(r["failed_column"], r["raw_value"]) for r in rows] == [
        ("lpep_pickup_datetime", "2019-02-30 08:15:00")
    ]
