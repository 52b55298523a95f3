"""Streaming jobs on files written by the tests, one file per micro-batch."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timedelta

from farebox.plans import jobs
from farebox.sources.tables import file_exists
from farebox.streaming import freshness
from tests.fixtures import edge_sources


def _one_row_per_file(df, folder):
    # later rows are written first, so a worse duplicate can arrive before the better one
    for i, row in enumerate(reversed(df.collect())):
        df.sparkSession.createDataFrame([row], df.schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_a_silent_source_is_told_without_new_rows(spark):
    root = tempfile.mkdtemp(prefix="silent-")
    os.makedirs(f"{root}/green")
    edge_sources(spark).yellow.drop("source_file").write.parquet(f"{root}/yellow")
    query = freshness.run_monitor(spark, f"{root}/green", f"{root}/yellow", f"{root}/alerts", f"{root}/ckpt", timedelta(seconds=2), timedelta(seconds=4))
    rows, stop = [], time.monotonic() + 120
    while len(rows) < 5 and time.monotonic() < stop and query.isActive:
        time.sleep(1)
        if file_exists(spark, f"{root}/alerts/_spark_metadata"):
            rows = spark.read.schema(freshness.ALERT_SCHEMA).parquet(f"{root}/alerts").collect()
    query.stop()
    told = {(r["service_type"], r["status"]): (r["last_arrival"] is not None, r["newest_pickup"]) for r in rows}
    newest = datetime(2019, 2, 1)
    assert told == {
        ("yellow", "pass"): (True, newest), ("yellow", "warn"): (True, newest), ("yellow", "error"): (True, newest),
        ("green", "warn"): (False, None), ("green", "error"): (False, None),
    }
