"""Continuous source-freshness monitor.

Each source has a little state: when pickups last arrived, and the status that was last
told.  A timer on that state goes off when the source has been silent for too long, so
``warn`` and ``error`` are raised without any new row.  Sources are expected from the
start, so one that never delivers is told too.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from farebox import schemas as S
from farebox.functions.times import ns_to_timestamp, parse_timestamp_text
from farebox.streaming.sources import file_stream, run

ALERT_SCHEMA = "service_type string, status string, told_at timestamp, last_arrival timestamp, newest_pickup timestamp_ntz"
STATE_SCHEMA = "last_arrival timestamp, newest_pickup timestamp_ntz, status string"

#: The state store that can hold timers.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def at(milliseconds: int) -> datetime:
    return datetime.fromtimestamp(milliseconds / 1000, timezone.utc).replace(tzinfo=None)


class Silence(StatefulProcessor):
    """Tells a source's status whenever it changes: ``pass`` on arrival, then ``warn`` and ``error``."""

    def __init__(self, warn_after: timedelta, error_after: timedelta):
        self.after = {"warn": warn_after, "error": error_after}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("source", STATE_SCHEMA)

    def wait(self, now: int) -> None:
        """Set the timers anew, from now on."""
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        for after in self.after.values():
            self.handle.registerTimer(now + int(after.total_seconds() * 1000))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.state.update((None, None, None))
        self.wait(timerValues.getCurrentProcessingTimeInMs())

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        known = self.state.get() if self.state.exists() else (None, None, None)
        newest = max((p for p in (known[1], *(r["newest_pickup"] for r in rows)) if p is not None), default=None)
        self.state.update((at(now), newest, "pass"))
        self.wait(now)
        if known[2] != "pass":
            yield Row(service_type=key[0], status="pass", told_at=at(now), last_arrival=at(now), newest_pickup=newest)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        last, newest, status = self.state.get()
        now = timerValues.getCurrentProcessingTimeInMs()
        found = "error" if status == "warn" else "warn"
        self.state.update((last, newest, found))
        yield Row(service_type=key[0], status=found, told_at=at(now), last_arrival=last, newest_pickup=newest)

    def close(self) -> None:
        pass


def newest_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with the newest pickup of all that a task has read, if it has read any."""
    found = [pc.max(b.column("newest_pickup")) for b in batches if len(b)]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array([pc.max(pa.array(found, found[0].type)).as_py()], found[0].type)], names=["newest_pickup"])


def arrivals(spark: SparkSession, green_folder: str, yellow_folder: str) -> DataFrame:
    """A row for each task that has read newly arrived pickups, with their service and the newest.

    A source's state is kept in one place, so what goes there must not grow with the files.
    """
    green = file_stream(spark, green_folder, S.GREEN_LAKE).select(parse_timestamp_text("lpep_pickup_datetime").alias("newest_pickup"))
    yellow = file_stream(spark, yellow_folder, S.YELLOW_LAKE).select(ns_to_timestamp("tpep_pickup_datetime").alias("newest_pickup"))
    each = {"green": green, "yellow": yellow}
    parts = [df.mapInArrow(newest_of_task, "newest_pickup timestamp_ntz").select(F.lit(s).alias("service_type"), "newest_pickup") for s, df in each.items()]
    return parts[0].unionByName(parts[1])


@contextmanager
def state_store(spark: SparkSession) -> Iterator[None]:
    """Streams started inside use the state store that can hold timers."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, STATE_STORE)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_monitor(
    spark: SparkSession,
    green_folder: str,
    yellow_folder: str,
    alerts_path: str,
    checkpoint: str,
    warn_after: timedelta = timedelta(hours=24),
    error_after: timedelta = timedelta(hours=48),
) -> StreamingQuery:
    """Add a row to ``alerts_path`` whenever the status of a source changes; runs until stopped.

    What counts is the time at which pickups arrive, not the pickup times: a wrong one
    in the future would hide a silent source.  A row with ``last_arrival`` NULL is of a
    source that has never delivered.
    """
    expected = spark.createDataFrame([(s,) for s in S.LAKE_SERVICES], "service_type string")
    alerts = arrivals(spark, green_folder, yellow_folder).groupBy("service_type").transformWithState(
        statefulProcessor=Silence(warn_after, error_after), outputStructType=ALERT_SCHEMA, outputMode="Append",
        timeMode="ProcessingTime", initialState=expected.groupBy("service_type"),
    )
    with state_store(spark):
        return run(alerts.writeStream.format("parquet").outputMode("append").trigger(processingTime="1 second"), checkpoint, alerts_path, once=False)
