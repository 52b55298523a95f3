"""Physical plans: broadcast lookups, partial top-1, pruned scans, no Python."""

from __future__ import annotations

from farebox.plans import jobs, reports
from farebox.plans.inputs import read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_shape(spark, sf_small):
    src = read_sources(spark, sf_small)
    plan = _plan(jobs.fact(src))
    assert plan.count("BroadcastHashJoin") == 3
    assert "WindowGroupLimit" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf_small):
    src = read_sources(spark, sf_small)
    plan = _plan(jobs.fact(src))
    yellow_scan = [line for line in plan.splitlines() if "yellow_trips" in line]
    assert yellow_scan and all("congestion_surcharge" not in line for line in yellow_scan)
    assert all("source_file" not in line for line in yellow_scan)


def test_reports_combine_before_the_shuffle(spark, sf_small):
    src = read_sources(spark, sf_small)
    lake_plan = _plan(reports.lake_location_revenue(src.green, src.yellow))
    assert "partial_sum" in lake_plan and "partial_count" in lake_plan
    mart_plan = _plan(jobs.monthly_dropoff_zone_revenue(spark, sf_small))
    assert "partial_sum" in mart_plan


def test_month_reads_prune_partitions(spark):
    import tempfile
    from datetime import date

    from pyspark.sql import functions as F

    from farebox.operators.stored_table import MONTH
    from farebox.plans.fact_store import write_fact
    from tests.fixtures import edge_sources

    path = tempfile.mkdtemp(prefix="prune-") + "/fact"
    write_fact(jobs.fact(edge_sources(spark)), path)
    touched = spark.read.parquet(path).where(F.col(MONTH).isin([date(2019, 2, 1)]))
    scan = [line for line in _plan(touched).splitlines() if "FileScan" in line or "Scan parquet" in line]
    assert scan and "PartitionFilters: [isnotnull(pickup_month" in scan[0]
    assert touched.count() == 1


def test_lake_report_scan_reads_only_used_columns(spark, sf_small):
    src = read_sources(spark, sf_small)
    plan = _plan(reports.lake_location_revenue(src.green, src.yellow))
    yellow_scan = [line for line in plan.splitlines() if "yellow_trips" in line]
    assert yellow_scan
    for unused in ("VendorID", "tpep_dropoff_datetime", "RatecodeID", "DOLocationID", "store_and_fwd_flag"):
        assert all(unused not in line for line in yellow_scan)
