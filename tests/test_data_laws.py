"""Laws the jobs must satisfy on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.functions.times import month_date
from farebox.plans import jobs
from farebox.plans.inputs import read_sources


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_keys_within_five_percent(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    approx = jobs.approx_distinct_trip_keys(spark, tables)
    exact = (
        jobs.trips_unioned(spark, tables)
        .groupBy("service_type", month_date("pickup_datetime").alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("vendor_id", "pickup_datetime", "pickup_location_id")).alias("exact"),
        )
    )
    joined = approx.join(exact, ["service_type", "pickup_month"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r["staged_rows"] == r["rows"]
        assert abs(r["approx_distinct_keys"] - r["exact"]) <= 0.05 * r["exact"]


def test_data_tests_fail_only_on_orphan_zones(spark, data_root):
    got = {r["test_id"]: r for r in jobs.data_tests(spark, f"{data_root}/sf0.001").collect()}
    assert len(got) == 33
    failing = {k for k, r in got.items() if r["status"] == "fail"}
    assert failing == {
        "relationships:fact_trips:pickup_location_id",
        "relationships:fact_trips:dropoff_location_id",
    }


def test_reconciliation_law(spark, data_root):
    rows = jobs.revenue_reconciliation(spark, f"{data_root}/odd").collect()
    assert rows and all(r["difference"] == 0 and r["fact_trips_count"] == r["mart_trips_count"] for r in rows)


def test_dev_build_counts_january_only(spark, data_root):
    tables = f"{data_root}/sf0.001"
    counts = {r["relation"]: r["row_count"] for r in jobs.transform_build_dev(spark, tables).collect()}
    src = read_sources(spark, tables)
    january = (F.col("pickup_datetime") >= "2019-01-01") & (F.col("pickup_datetime") < "2019-02-01")
    assert counts["fact_trips"] == jobs.fact(src).where(january).count()
    assert counts["zone_lookup"] == 265 and counts["dim_zones"] == 265 and counts["payment_lookup"] == 7


def test_backfill_loads_what_the_loss_audit_predicts(spark, data_root):
    tables = f"{data_root}/sf0.001"
    losses = jobs.high_water_mark_losses(spark, tables).agg(F.sum("loaded_trips")).first()[0]
    assert jobs.monthly_backfill(spark, tables).count() == losses


def test_partition_sizes_count_every_fact_row(spark, data_root):
    tables = f"{data_root}/sf0.001"
    sizes = jobs.fact_partition_sizes(spark, tables)
    per_month = {r["pickup_month"]: r["rows"] for r in sizes.collect()}
    fact = jobs.fact(read_sources(spark, tables))
    want = {r[0]: r[1] for r in fact.groupBy(month_date("pickup_datetime")).count().collect()}
    assert per_month == want
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in sizes.collect())


def test_few_totals_differ_from_the_sum_of_their_parts(spark, sf_small):
    found = jobs.fact_anomalies_by_month(spark, sf_small).selectExpr("sum(total_mismatch)", "sum(trips)").first()
    assert 0 < found[0] < 0.05 * found[1]
