"""Reports over the made-up trips, against figures worked out by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.plans import audits, jobs, reports
from farebox.plans import models as M
from farebox.plans.history import revenue_restatement_history
from tests.fixtures import edge_sources

JAN, FEB = date(2019, 1, 1), date(2019, 2, 1)


def table(df, *columns) -> set[tuple]:
    """The rows as a set, with money and means as rounded numbers."""
    plain = lambda v: round(float(v), 4) if isinstance(v, (Decimal, float)) else tuple(v) if isinstance(v, list) else v
    rows = [tuple(plain(r[c]) for c in columns or df.columns) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.fixture(scope="module")
def src(spark):
    return edge_sources(spark)


def test_revenue_by_dropoff_zone(fact):
    assert table(reports.monthly_dropoff_zone_revenue(fact)) == {
        ("Newark Airport", JAN, "Green", 2, 15.0, 17.6, 6.0),
        ("Newark Airport", JAN, "Yellow", 2, 28.25, 32.85, 20.0),
        ("Newark Airport", FEB, "Yellow", 1, -5.0, -2.7, -2.0),
    }


def test_revenue_by_borough(fact):
    assert table(reports.monthly_borough_revenue(fact)) == {
        ("Queens", JAN, "Green", 2, 15.0, 0.0, 17.6),
        ("Queens", JAN, "Yellow", 1, 7.25, 1.0, 9.55),
        ("EWR", JAN, "Yellow", 1, 21.0, 1.0, 23.3),
        (None, FEB, "Yellow", 1, -5.0, 1.0, -2.7),
    }


def test_revenue_by_vendor(fact):
    assert table(reports.monthly_vendor_revenue(fact, M.dim_vendors(fact))) == {
        (1, "Creative Mobile Technologies", JAN, "Green", 1, 11.8, 1.5),
        (2, "VeriFone Inc.", JAN, "Green", 1, 5.8, 1.5),
        (1, "Creative Mobile Technologies", JAN, "Yellow", 1, 9.55, 2.0),
        (4, "Unknown/Other", JAN, "Yellow", 1, 23.3, 2.0),
        (5, None, FEB, "Yellow", 1, -2.7, 2.0),
    }


def test_payment_mix(fact):
    assert table(reports.monthly_payment_mix(fact)) == {
        (1, "Credit card", JAN, "Green", 1, 0.0, 11.8, 0.5),
        (0, "Unknown", JAN, "Green", 1, 0.0, 5.8, 0.5),
        (2, "Cash", JAN, "Yellow", 1, 1.0, 9.55, 0.5),
        (1, "Credit card", JAN, "Yellow", 1, 1.0, 23.3, 0.5),
        (9, "Unknown", FEB, "Yellow", 1, 1.0, -2.7, 1.0),
    }


def test_zone_pairs_and_hours(fact):
    assert table(reports.zone_pair_trip_counts(fact)) == {
        (56, 1, JAN, 2, 5.5, 21.35), (57, 1, JAN, 1, 11.0, 5.8), (1, 1, JAN, 1, 30.0, 23.3), (999, 1, FEB, 1, -2.0, -2.7),
    }
    assert table(reports.pickup_hour_profile(fact)) == {
        (10, JAN, "Green", 1, 1.0, 11.8), (23, JAN, "Green", 1, 11.0, 5.8), (10, JAN, "Yellow", 1, 10.0, 9.55),
        (12, JAN, "Yellow", 1, 30.0, 23.3), (0, FEB, "Yellow", 1, -2.0, -2.7),
    }


def test_mart_and_raw_rows_against_the_fact(fact, src):
    assert table(reports.revenue_reconciliation(fact, M.zone_revenue_mart(fact))) == {
        (JAN, "Green", 2, 2, 17.6, 17.6, 0.0), (JAN, "Yellow", 2, 2, 32.85, 32.85, 0.0), (FEB, "Yellow", 1, 1, -2.7, -2.7, 0.0),
    }
    assert table(reports.report_gap_by_month(src.green, src.yellow, fact)) == {
        (JAN, "Green", 4, 122.2, 2, 17.6, 2, 104.6),
        (None, "Green", 1, 2.3, 0, None, 1, None),
        (JAN, "Yellow", 3, 55.15, 2, 32.85, 1, 22.3),
        (FEB, "Yellow", 1, -2.7, 1, -2.7, 0, 0.0),
    }


def test_codes_and_zones_without_a_lookup_entry(fact, src):
    assert table(audits.unmapped_codes(fact, src.payment_lookup, src.zone_lookup)) == {
        ("vendor", 5, "Yellow", 1), ("payment_type", 9, "Yellow", 1), ("pickup_zone", 999, "Yellow", 1),
    }
    orphans = audits.zone_relationship_orphans(fact, M.dim_zones(src.zone_lookup))
    assert table(orphans, "role", "location_id") == {("pickup", 999)}
    assert table(audits.zone_name_collisions(src.zone_lookup, fact)) == {("Corona", (56, 57), ("Queens",), 3)}


def test_where_raw_rows_go(src):
    green, yellow = "green_tripdata_2019-01.csv.gz", "yellow_tripdata_2019-01.csv.gz"
    columns = ["source_file", "raw_rows", "rejected_rows", "no_vendor_rows", "staged_rows", "distinct_keys", "duplicate_rows"]
    assert table(audits.dedup_loss_by_file(src.green, src.yellow), *columns) == {(green, 5, 1, 1, 3, 2, 1), (yellow, 4, 0, 0, 4, 3, 1)}
    assert table(audits.late_rows_by_file(src.green, src.yellow)) == {
        (green, 5, 0, 0, 1, datetime(2019, 1, 5, 10, 0, 59), datetime(2019, 1, 31, 23, 59, 59)),
        (yellow, 4, 0, 1, 0, datetime(2019, 1, 5, 10, 0, 59), datetime(2019, 2, 1)),
    }
    twice = src.green.union(src.green.where("fare_amount = 4.5"))
    assert table(audits.duplicate_raw_rows(twice, src.yellow)) == {(green, 6, 5, 1, 1), (yellow, 4, 4, 0, 0)}


def test_a_row_with_a_fractional_code_is_not_counted_as_loaded(spark, src, tmp_path):
    odd = src.green.withColumn("RatecodeID", F.when(F.col("fare_amount") == 3, 1.5).otherwise(F.col("RatecodeID")))
    for name, df in (("green_trips", odd), ("yellow_trips", src.yellow), ("taxi_zones", src.zones), ("payment_types", src.payments)):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert table(jobs.raw_row_counts(spark, str(tmp_path))) == {("green_tripdata", 3), ("yellow_tripdata", 4)}


def test_a_zone_that_lost_its_trips_is_compared_with_zero(spark):
    month = lambda year, m=1: date(year, m, 1)
    rows = [
        ("Left", month(2019), "Green", Decimal("10.000"), 4), ("Stays", month(2019), "Green", Decimal("8.000"), 2), ("Free", month(2019), "Green", Decimal("0.000"), 1),
        ("Stays", month(2020), "Green", Decimal("6.000"), 3), ("New", month(2020), "Green", Decimal("5.000"), 1), ("Free", month(2020), "Green", None, 2),
        ("Left", month(2020), "Yellow", Decimal("1.000"), 1), ("Left", month(2019, 2), "Yellow", Decimal("1.000"), 1),
    ]
    mart = spark.createDataFrame(rows, "pickup_zone string, revenue_month date, service_type string, revenue_monthly_total_amount decimal(28,3), total_monthly_trips bigint")
    got = table(reports.zone_revenue_year_over_year(mart))
    assert {r for r in got if r[1].year == 2020} == {
        ("Left", month(2020), "Green", 0.0, 10.0, -10.0, -100.0, 0, 4),
        ("Stays", month(2020), "Green", 6.0, 8.0, -2.0, -25.0, 3, 2),
        ("New", month(2020), "Green", 5.0, 0.0, 5.0, None, 1, 0),
        ("Free", month(2020), "Green", None, 0.0, None, None, 2, 1),
        ("Left", month(2020), "Yellow", 1.0, None, None, None, 1, None),
    }
    assert ("Left", month(2019), "Green", 10.0, None, None, None, 4, None) in got and len(got) == 9


def test_fleet_peak_counts_trips_from_the_day_before(spark):
    at = lambda day, hour, minute=0: datetime(2019, 1, day, hour, minute)
    rows = [
        ("Green", at(1, 10), at(1, 11)), ("Green", at(1, 11), at(1, 12)),  # one begins as the other ends
        ("Green", at(1, 23), at(2, 0)), ("Green", at(1, 23, 30), at(4, 1)), ("Green", at(1, 23, 40), at(2, 0, 10)),
        ("Green", at(2, 5), at(2, 6)), ("Green", at(2, 5), at(2, 6)), ("Green", at(4, 2), at(4, 3)),
        ("Green", at(5, 1), None), ("Green", at(5, 1), at(5, 1)), ("Yellow", at(1, 10), at(1, 10, 30)),
    ]
    fact = spark.createDataFrame(rows, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    assert table(reports.fleet_peak_by_day(fact)) == {
        ("Green", date(2019, 1, 1), 5, 3, at(1, 23, 40)),
        ("Green", date(2019, 1, 2), 2, 3, at(2, 5)),
        ("Green", date(2019, 1, 4), 1, 1, at(4, 0)),
        ("Yellow", date(2019, 1, 1), 1, 1, at(1, 10)),
    }


def test_restated_revenue_equals_building_each_publication(spark, src):
    green = lambda row, month: src.green.where(row).withColumn("source_file", F.lit(f"green_tripdata_2019-{month}.csv.gz"))
    # Later files hold a worse and a better row of known trips, a late trip and an exact repeat.
    rows = green("fare_amount in (99, 4.5)", "01").union(green("fare_amount = 10.5", "02")).union(green("fare_amount in (99, 4.5)", "03"))
    late = src.yellow.withColumn("source_file", F.when(F.col("payment_type") == 2, "yellow_tripdata_2019-03.csv.gz").otherwise(F.col("source_file")))
    rows, late = (spark.createDataFrame(df.collect(), df.schema) for df in (rows, late))
    want, before = set(), {}
    for month in ("01", "02", "03"):
        early = F.substring_index("source_file", "-", -1) <= f"{month}.csv.gz"
        fact = jobs.fact(replace(src, green=rows.where(early), yellow=late.where(early)))
        now = {(r["service_type"], r["m"]): (r["n"], float(r["total"])) for r in fact.groupBy("service_type", F.trunc("pickup_datetime", "month").alias("m")).agg(F.count("*").alias("n"), F.sum("total_amount").alias("total")).collect()}
        want |= {(*k, date(2019, int(month), 1), n, total, round(total - before[k][1], 3) if k in before else None) for k, (n, total) in now.items() if before.get(k) != (n, total)}
        before = now
    assert len(want) == 5
    assert table(revenue_restatement_history(rows, late, src.payment_lookup)) == want
