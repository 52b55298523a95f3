"""Lake conversion and streaming loads on files written by the tests."""

from __future__ import annotations

import gzip
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.plans import jobs
from farebox.plans.lake_to_mart import source_files_to_mart
from farebox.plans.models import zone_revenue_mart
from farebox.plans.reports import lake_location_revenue
from farebox.sources.lake import LOG_SCHEMA, conversion_check, ingest, schema_drift
from farebox.sources.tables import write_one_file
from farebox.streaming.loads import load_new_files, load_typed_green, read_batched, read_loaded
from tests.fixtures import GREEN_ROWS, YELLOW_ROWS, edge_sources


def _write_csv(path: str, header: list[str], rows: list[list[str]]) -> None:
    with gzip.open(path, "wt") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_ingest_reports_each_month_and_reruns_convert_nothing(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    sources, lake = f"{root}/sources", f"{root}/lake"
    os.makedirs(sources)
    header = ["VendorID", "tpep_pickup_datetime", "fare_amount"]
    _write_csv(f"{sources}/yellow_tripdata_2019-02.csv.gz", header, [["1", "1548979200000000000", "7.5"]] * 3)
    # made-up corrupt file for the test: text in a numeric column
    _write_csv(f"{sources}/yellow_tripdata_2019-03.csv.gz", header, [["x", "not-a-number", "1"]])
    manifest = spark.createDataFrame(
        [("yellow", 2019, m, f"yellow/yellow_tripdata_2019-{m:02d}.parquet") for m in (1, 2, 3, 4)],
        "service_type string, year int, month int, object_key string",
    )
    listing = spark.createDataFrame([("yellow/yellow_tripdata_2019-01.parquet",)], "key string")
    schemas = {"yellow": S.YELLOW_LAKE}
    report = {r["month"]: (r["status"], r["rows"]) for r in ingest(spark, manifest, listing, sources, lake, schemas).collect()}
    assert report == {1: ("skipped", None), 2: ("loaded", 3), 3: ("failed", None), 4: ("failed", None)}
    assert not os.path.exists(f"{lake}/yellow/yellow_tripdata_2019-03.parquet")
    assert os.path.isfile(f"{lake}/yellow/yellow_tripdata_2019-02.parquet")
    assert not [name for name in os.listdir(f"{lake}/yellow") if name.startswith("_")]
    converted = spark.read.parquet(f"{lake}/yellow/yellow_tripdata_2019-02.parquet")
    assert converted.schema == S.YELLOW_LAKE and converted.count() == 3
    again = {r["month"]: r["status"] for r in ingest(spark, manifest, listing, sources, lake, schemas).collect()}
    assert again == {1: "skipped", 2: "skipped", 3: "failed", 4: "failed"}


def test_schema_drift_lists_missing_extra_and_retyped(spark):
    df = spark.createDataFrame([(1, 2.0, "x")], "vendorid bigint, RatecodeID double, surprise string")
    drift = schema_drift(spark, {("yellow", "yellow_tripdata_2019-01.csv.gz"): df.schema}, {"yellow": S.YELLOW_DECLARED})
    got = {(r["column"], r["kind"]) for r in drift.collect()}
    assert ("RatecodeID", "type") in got and ("surprise", "extra") in got
    assert ("VendorID", "missing") not in got
    assert sum(1 for _, k in got if k == "missing") == len(S.YELLOW_DECLARED) - 2


def test_streaming_loads_take_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = edge_sources(spark)
    src.yellow.drop("source_file").write.parquet(f"{root}/files/y1")
    src.green.write.parquet(f"{root}/green")
    for _ in range(2):
        load_new_files(spark, f"{root}/files/y1", f"{root}/raw_yellow", f"{root}/ckpt-y")
    assert read_loaded(spark, f"{root}/raw_yellow").count() == len(YELLOW_ROWS)
    for _ in range(2):
        load_typed_green(spark, f"{root}/green", f"{root}/raw_green", f"{root}/rejects", f"{root}/ckpt-g")
    loaded = read_batched(spark, f"{root}/raw_green", S.GREEN_RAW)
    assert loaded.count() == len(GREEN_ROWS) - 1
    rejects = spark.read.parquet(f"{root}/rejects").where(F.col("failed_column").isNotNull())
    assert [r["failed_column"] for r in rejects.collect()] == ["lpep_pickup_datetime"]


def test_csv_lookup_keeps_na_text(spark):
    from farebox.sources.seeds import read_lookup_csv, zone_lookup

    root = tempfile.mkdtemp(prefix="seed-")
    with open(f"{root}/zones.csv", "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n")
        f.write("1,EWR,Newark Airport,EWR\n")
        f.write("264,Unknown,NV,N/A\n")
        f.write("265,Unknown,NA,N/A\n")
    schema = "locationid int, borough string, zone string, service_zone string"
    rows = zone_lookup(read_lookup_csv(spark, f"{root}/zones.csv", schema)).collect()
    assert [(r["locationid"], r["zone"], r["service_zone"]) for r in rows] == [
        (1, "Newark Airport", "EWR"), (264, "NV", "N/A"), (265, "NA", "N/A")
    ]


def test_an_unreadable_raw_table_is_not_taken_for_an_empty_one(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    assert read_batched(spark, f"{root}/raw", S.GREEN_RAW).count() == 0
    os.makedirs(f"{root}/raw/load_batch=0")
    with open(f"{root}/raw/load_batch=0/part-0.parquet", "wb") as out:
        out.write(b"PAR1")  # corrupted for this test
    with pytest.raises(Exception):
        read_batched(spark, f"{root}/raw", S.GREEN_RAW).count()


def test_conversion_check_tells_all_five_outcomes(spark):
    # Made-up files: the first was converted whole, the others went wrong in different ways.
    files = [("green_tripdata_2019-01.csv.gz", 3), ("green_tripdata_2019-02.csv.gz", 2), ("green_tripdata_2019-03.csv.gz", 1),
             ("yellow_tripdata_2019-01.csv.gz", 2), ("yellow_tripdata_2019-02.csv.gz", 1)]
    rows = spark.createDataFrame([(name,) for name, n in files for _ in range(n)], "source_file string")
    key = lambda name: f"{name.split('_')[0]}/{name.replace('.csv.gz', '.parquet')}"
    listing = spark.createDataFrame([(key(name),) for name, _ in files[:4]], "key string")
    log = [(key(files[0][0]), 1, 2), (key(files[0][0]), 1, 2), (key(files[0][0]), 2, 1), (key(files[1][0]), 3, 0), (key(files[3][0]), 4, 2), (key(files[3][0]), 5, 2), (key(files[4][0]), 6, 1), (key(files[2][0]).upper(), 7, 1)]
    found = conversion_check(rows, listing, spark.createDataFrame(log, LOG_SCHEMA)).collect()
    assert {(r["source_file"], r["source_rows"], r["written_rows"], r["status"]) for r in found} == {
        (files[0][0], 3, 3, "complete"), (files[1][0], 2, 0, "short"), (files[2][0], 1, None, "unknown"),
        (files[3][0], 2, 4, "excess"), (files[4][0], 1, 1, "missing"),
    }


def test_lake_report_reads_files_of_different_layouts(spark):
    root = tempfile.mkdtemp(prefix="layouts-")
    src = edge_sources(spark)
    green = src.green.drop("source_file")
    # The same rows once more as a later layout has them: other order, case and types, a column renamed.
    later = green.select(*[F.col(c).alias(c.lower()) for c in reversed(green.columns)]).drop("ehail_fee").withColumnRenamed("improvement_surcharge", "improvement_fee")
    for c in ("lpep_pickup_datetime", "lpep_dropoff_datetime"):
        later = later.withColumn(c, F.unix_micros(F.expr(f"try_cast({c} as timestamp)")) * 1000)
    later = later.withColumn("payment_type", F.col("payment_type").cast("bigint"))
    write_one_file(green, f"{root}/green/first.parquet")
    write_one_file(later, f"{root}/green/later.parquet")
    write_one_file(src.yellow.drop("source_file"), f"{root}/yellow/only.parquet")
    got = {(r["revenue_zone"], r["revenue_month"], r["service_type"]): (r["revenue_monthly_fare"], r["revenue_monthly_improvement_surcharge"])
           for r in jobs.lake_revenue_report(spark, f"{root}/green", f"{root}/yellow", f"{root}/report").collect()}
    once = {(r["revenue_zone"], r["revenue_month"], r["service_type"]): (r["revenue_monthly_fare"], r["revenue_monthly_improvement_surcharge"])
            for r in lake_location_revenue(src.green, src.yellow).collect()}
    assert got == {k: (2 * fare if k[2] == "green" else fare, surcharge) for k, (fare, surcharge) in once.items()}
    told = {(r["column"], r["kind"]) for r in spark.read.parquet(f"{root}/report-layouts").collect()}
    assert told == {("ehail_fee", "missing"), ("improvement_surcharge", "missing"), ("improvement_fee", "extra")}


def test_an_unreadable_source_file_counts_nowhere_until_it_is_whole(spark):
    root = tempfile.mkdtemp(prefix="to-mart-")
    src = edge_sources(spark)
    os.makedirs(f"{root}/sources")
    for service, df in (("green", src.green), ("yellow", src.yellow)):
        rows = [[("" if v is None else str(v)) for v in r] for r in df.drop("source_file").collect()]
        _write_csv(f"{root}/sources/{service}_tripdata_2019-01.csv.gz", df.columns[:-1], rows)
    whole = open(f"{root}/sources/yellow_tripdata_2019-01.csv.gz", "rb").read()
    with open(f"{root}/sources/yellow_tripdata_2019-01.csv.gz", "wb") as out:
        out.write(whole[: len(whole) // 2])  # cut off for this test
    manifest = spark.createDataFrame([(s, 2019, 1, f"{s}/{s}_tripdata_2019-01.parquet") for s in ("green", "yellow")], "service_type string, year int, month int, object_key string")

    def run():
        build = source_files_to_mart(spark, manifest, f"{root}/sources", f"{root}/lake", f"{root}/out", src.zones, src.payments, datetime(2019, 2, 1))
        outcome = {r["service_type"]: r["status"] for r in spark.read.parquet(f"{root}/out/conversions").collect()}
        return outcome, sorted(map(str, build.relations["monthly_zone_revenue"].collect()))

    mart = lambda *services: sorted(map(str, zone_revenue_mart(jobs.fact(src).where(F.col("service_type").isin(*services))).collect()))
    assert run() == ({"green": "loaded", "yellow": "failed"}, mart("Green"))
    assert [r["raw_value"] for r in spark.read.parquet(f"{root}/out/rejects").collect()] == ["2019-02-30 08:15:00"]
    with open(f"{root}/sources/yellow_tripdata_2019-01.csv.gz", "wb") as out:
        out.write(whole)
    assert run() == ({"green": "skipped", "yellow": "loaded"}, mart("Green", "Yellow"))
    assert {r["object_key"]: r["row_count"] for r in spark.read.parquet(f"{root}/out/conversion_log").collect()} == {
        "green/green_tripdata_2019-01.parquet": len(GREEN_ROWS), "yellow/yellow_tripdata_2019-01.parquet": len(YELLOW_ROWS)}
