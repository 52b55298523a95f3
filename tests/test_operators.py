"""Operators on small rows built by the tests, including odd rows."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.casts import money, whole_int_or_null
from farebox.functions.times import duration_minutes, ns_to_timestamp, parse_timestamp_text
from farebox.operators import dedup
from farebox.operators.dedup import keep_first, keep_first_in_place
from farebox.operators.quality import (
    Check,
    ContractError,
    accepted_values,
    assert_contract,
    contract_violations,
    freshness,
    not_null,
    relationships,
    run_checks,
    unique,
    unique_combination,
)


def test_nanoseconds_become_exact_microseconds(spark):
    df = spark.createDataFrame([(1546336859000001000,), (1546336859999999999,), (None,)], "ns bigint")
    got = [r[0] for r in df.select(ns_to_timestamp("ns")).collect()]
    assert got == [datetime(2019, 1, 1, 10, 0, 59, 1), datetime(2019, 1, 1, 10, 0, 59, 999999), None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2019-01-05 10:00:59", datetime(2019, 1, 5, 10, 0, 59)),
        (" 2019-10-02 11:21:40", datetime(2019, 10, 2, 11, 21, 40)),
        ("2019-06-15T14:03:59", datetime(2019, 6, 15, 14, 3, 59)),
        ("2019-01-01 10:00:59.000", datetime(2019, 1, 1, 10, 0, 59)),
        ("2019-01-01 10:00:59.1234567", datetime(2019, 1, 1, 10, 0, 59, 123456)),
        ("2019-02-30 08:15:00", None),
        ("2019-13-01 00:00:00", None),
        ("2019-01-01 24:00:00", None),
        ("01/17/2019 07:45:12 PM", None),
        ("2019-01-01", None),
        ("n/a", None),
        (None, None),
    ],
)
def test_timestamp_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp_text("t")).first()[0] == expected


def test_duration_counts_minute_boundaries(spark):
    rows = [
        (datetime(2019, 1, 5, 10, 0, 59), datetime(2019, 1, 5, 10, 1, 0), 1),
        (datetime(2019, 2, 1, 0, 0, 0), datetime(2019, 1, 31, 23, 58, 0), -2),
        (datetime(2019, 1, 31, 23, 59, 59), datetime(2019, 2, 1, 0, 10, 0), 11),
        (datetime(2019, 3, 10, 2, 30, 0), datetime(2019, 3, 10, 3, 30, 0), 60),
        (datetime(2019, 1, 1), None, None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want bigint")
    for got, want in df.select(duration_minutes("a", "b"), "want").collect():
        assert got == want


def test_lenient_and_strict_casts(spark):
    df = spark.createDataFrame([(1.0,), (2.7,), (1e20,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(whole_int_or_null("x")).collect()] == [1, None, None, None, None]
    money_df = spark.createDataFrame([(0.3,), (0.5,), (12.5,), (2.675,)], "x double")
    assert [r[0] for r in money_df.select(money("x")).collect()] == [
        Decimal("0.300"), Decimal("0.500"), Decimal("12.500"), Decimal("2.675")
    ]


def test_keep_first_survivor_does_not_depend_on_partitioning(spark):
    rows = [
        ("k1", datetime(2019, 1, 1, 10, 20), 99.0),
        ("k1", datetime(2019, 1, 1, 10, 1), 10.5),
        ("k1", None, 1.0),
        ("k1", datetime(2019, 1, 1, 10, 1), 3.0),  # tie on dropoff: smaller fare wins
        ("k2", None, 5.0),
        (None, datetime(2019, 1, 1), 7.0),
        (None, datetime(2019, 1, 2), 8.0),
    ]
    df = spark.createDataFrame(rows, "k string, dropoff timestamp_ntz, fare double")
    want = {tuple(r) for r in keep_first(df, ["k"], ["dropoff"]).collect()}
    assert {(k, fare) for k, _, fare in want} == {(None, 7.0), ("k1", 3.0), ("k2", 5.0)}
    for n in (1, 3, 7):
        again = {tuple(r) for r in keep_first(df.repartition(n), ["k"], ["dropoff"]).collect()}
        assert again == want


def test_checks_report_violations(spark):
    df = spark.createDataFrame(
        [(1, "Green", 1), (1, "Green", 2), (2, "Blue", None), (None, None, 999)],
        "id int, service string, zone int",
    )
    zones = spark.createDataFrame([(1,), (2,)], "location_id int")
    assert not_null(df, "id").count() == 1
    assert [r["id"] for r in unique(df, "id").collect()] == [1]
    assert [r["service"] for r in accepted_values(df, "service", ["Green", "Yellow"]).collect()] == ["Blue"]
    assert [r["zone"] for r in relationships(df, "zone", zones, "location_id").collect()] == [999]
    assert unique_combination(df, ["id", "service"]).count() == 1
    checks = [
        Check("not_null", "t", ("id",)),
        Check("unique", "t", ("id",)),
        Check("accepted_values", "t", ("service",), ("Green", "Yellow")),
        Check("relationships", "t", ("zone",), parent="z", parent_field="location_id"),
        Check("unique_combination", "t", ("id", "service")),
        Check("not_null", "z", ("location_id",)),
    ]
    got = {r["test_id"]: (r["failures"], r["status"]) for r in run_checks({"t": df, "z": zones}, checks).collect()}
    assert got == {
        "not_null:t:id": (1, "fail"),
        "unique:t:id": (1, "fail"),
        "accepted_values:t:service": (1, "fail"),
        "relationships:t:zone": (1, "fail"),
        "unique_combination:t:id,service": (1, "fail"),
        "not_null:z:location_id": (0, "pass"),
    }


def test_freshness_thresholds(spark):
    as_of = datetime(2019, 8, 1)
    for hours, status in ((23, "pass"), (25, "warn"), (49, "error"), (-5, "pass")):
        df = spark.createDataFrame([(as_of - timedelta(hours=hours),)], "p timestamp_ntz")
        row = freshness(df, "p", as_of).first()
        assert row["status"] == status and row["age_hours"] == pytest.approx(hours)
    empty = spark.createDataFrame([], "p timestamp_ntz")
    assert freshness(empty, "p", as_of).first()["status"] == "error"


def test_contract_violations_and_guard(spark):
    df = spark.createDataFrame([], S.FACT_CONTRACT)
    assert contract_violations(spark, df.schema, S.FACT_CONTRACT).count() == 0
    assert_contract(df, S.FACT_CONTRACT)
    bad = (
        df.drop("trip_duration_minutes")
        .withColumn("pickup_hour", F.lit(1))
        .withColumn("passenger_count", F.col("passenger_count").cast("bigint"))
    )
    got = {(r["column"], r["kind"]) for r in contract_violations(spark, bad.schema, S.FACT_CONTRACT).collect()}
    assert got == {("trip_duration_minutes", "missing"), ("pickup_hour", "extra"), ("passenger_count", "type")}
    with pytest.raises(ContractError):
        assert_contract(bad, S.FACT_CONTRACT)


def test_wall_clock_times_ignore_the_session_time_zone(spark):
    from farebox.functions.times import month_start, ntz_literal

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2019-03-10 02:30 does not exist in New York (clocks jump at 02:00)
        df = spark.createDataFrame([(1552185000000000000,)], "ns bigint")
        row = df.select(
            ns_to_timestamp("ns").alias("t"),
            month_start(ns_to_timestamp("ns")).alias("m"),
            ntz_literal(datetime(2019, 3, 10, 2, 30)).alias("lit"),
            duration_minutes(ntz_literal("2019-03-10 01:59:00"), ntz_literal("2019-03-10 03:01:00")).alias("d"),
        ).first()
        assert row["t"] == datetime(2019, 3, 10, 2, 30)
        assert row["m"] == datetime(2019, 3, 1)
        assert row["lit"] == datetime(2019, 3, 10, 2, 30)
        assert row["d"] == 62
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("few", [100, 1])
def test_only_rows_that_share_a_key_are_moved(spark, monkeypatch, few):
    monkeypatch.setattr(dedup, "FEW_KEYS", few)
    rows = [(k, t, "x" * k) for k, t in [(1, 5), (1, None), (1, 3), (2, 1), (3, 9), (3, 9), (4, None)]] + [(None, 2, "a"), (None, 1, "b")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = keep_first_in_place(df, ["k"], ["t"])
    assert sorted(map(str, got.collect())) == sorted(map(str, keep_first(df, ["k"], ["t"]).collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert ("LeftAnti" in plan) == (few == 100)
    single = df.where("k in (2, 4)")
    assert "Exchange" not in keep_first_in_place(single, ["k"], ["t"])._jdf.queryExecution().executedPlan().toString()


def test_unique_finds_repeats_and_moves_no_values_without_them(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], "k string")
    assert [tuple(r) for r in unique(df, "k").collect()] == [("a", 2)]
    single = unique(df.where("k = 'b' or k is null"), "k")
    assert single.collect() == []
    assert "xxhash64" in single._jdf.queryExecution().executedPlan().toString()
