"""Corrections of what is already stored and published: a reissued source file, a new zone lookup.

A correction changes only the months that it concerns, in the stored fact and then in the
revenue mart.  Before it changes anything it notes these months beside the mart.  If it
stops half-way, running it again goes over the noted months too, so the mart never keeps
figures of trips that the fact no longer has.
"""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.times import month_date
from farebox.operators.stored_table import BUCKET, MONTH, StoredTable, in_months
from farebox.plans import models as M
from farebox.plans.inputs import Sources
from farebox.plans.repair import differing_months
from farebox.sources.raw_load import load_green
from farebox.sources.tables import file_exists, parquet_writer, read_text, several_open_files, store, write_text

MART_KEY = ("pickup_zone", "revenue_month", "service_type")
ZONE_NAMES = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


# ------------------------------------------------------------ months under correction


def months_due(mart: StoredTable) -> set:
    """Months that a correction which stopped half-way may have left behind."""
    note = f"{mart.path}-due.json"
    text = read_text(mart.spark, note) if file_exists(mart.spark, note) else ""
    return {m and date.fromisoformat(m) for m in json.loads(text or "[]")}


def note_due(mart: StoredTable, months: set) -> None:
    write_text(mart.spark, f"{mart.path}-due.json", json.dumps([m and m.isoformat() for m in months]))


def months_of(trips: DataFrame) -> set:
    return {r[0] for r in trips.select(month_date("pickup_datetime")).distinct().collect()}


def only_months(trips: DataFrame, months: set) -> DataFrame:
    return trips.withColumn(MONTH, month_date("pickup_datetime")).where(in_months(list(months))).drop(MONTH)


# ------------------------------------------------------------ the mart


def correct_mart(fact: StoredTable, mart: StoredTable, months: set, changes_path: str) -> DataFrame:
    """Compute ``months`` of the mart anew from the stored fact and write those that differ.

    Returns each row that changed, as ``before`` and ``after``; NULL where the mart has no such row.
    """
    old = mart.stored().where(in_months(list(months)))
    new = M.zone_revenue_mart(fact.stored().where(in_months(list(months))))
    values = [c for c in new.columns if c not in MART_KEY]
    side = lambda df, name: df.select(*MART_KEY, F.lit(name).alias("side"), F.struct(*values).alias("figures"))
    pick = lambda name: F.max(F.when(F.col("side") == name, F.col("figures"))).alias(name)
    both = side(old, "before").unionByName(side(new, "after")).groupBy(*MART_KEY).agg(pick("before"), pick("after"))
    changes = store(both.where(~F.col("before").eqNullSafe(F.col("after"))), changes_path)
    changed = [r[0] for r in changes.select("revenue_month").distinct().collect()]
    mart.replace_months(M.zone_revenue_mart(fact.stored().where(in_months(changed))), changed)
    return changes


def published_changes(changes: DataFrame) -> DataFrame:
    """The mart rows whose trips or revenue changed, with both figures before and after."""
    trips = lambda side: F.coalesce(F.col(f"{side}.total_monthly_trips"), F.lit(0)).alias(f"trips_{side}")
    revenue = lambda side: F.col(f"{side}.revenue_monthly_total_amount").alias(f"revenue_{side}")
    out = changes.select(*MART_KEY, trips("before"), trips("after"), revenue("before"), revenue("after"))
    return out.where("trips_before <> trips_after or not revenue_before <=> revenue_after")


# ------------------------------------------------------------ a reissued source file


def store_raw(rows: DataFrame, path: str) -> None:
    """Write raw rows by source file; the files that ``rows`` come from are replaced, others stay."""
    with several_open_files(rows.sparkSession):
        parquet_writer(rows).option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path)


def reload_file(raw_dir: str, service: str, reissue: DataFrame, lookups: Sources, fact: StoredTable, mart: StoredTable, work_dir: str) -> DataFrame:
    """Put ``reissue`` in the place of its file's first version, in raw table, fact and mart.

    The raw tables are ``green`` and ``yellow`` under ``raw_dir``, as ``store_raw`` writes
    them; ``lookups`` gives zones and payment types.  Months in which either version has
    pickups are built anew from all files, so trips that only the first version had go, and
    a duplicate from another file can take the place of one.  A reissue without rows, or
    with rows of several files, is refused before anything is changed.  Returns the
    ``published_changes``; loading the same reissue again returns none.
    """
    spark, path = fact.spark, f"{raw_dir}/{service}"
    files = [r[0] for r in reissue.select("source_file").distinct().limit(2).collect()]
    if len(files) != 1 or files[0] is None:
        raise ValueError("a reissue must hold rows of exactly one source file")
    stage = {"green": lambda df: M.stg_green(load_green(df)), "yellow": M.stg_yellow}[service]
    raw = spark.read.parquet(path)
    months = months_of(stage(raw.where(F.col("source_file") == files[0]))) | months_of(stage(reissue)) | months_due(mart)
    note_due(mart, months)
    store_raw(reissue.select(*raw.columns), path)

    green, yellow = (spark.read.parquet(f"{raw_dir}/{s}") for s in ("green", "yellow"))
    staged = M.trips_unioned(M.stg_green(load_green(green)), M.stg_yellow(yellow))
    trips = M.trips_deduplicated(only_months(staged, months), lookups.payment_lookup)
    wanted = store(M.fact_trips(trips, M.dim_zones(lookups.zone_lookup)), f"{work_dir}/trips")
    fact.finish_interrupted()
    stored = fact.stored().where(in_months(list(months))).select(*S.FACT_CONTRACT.fieldNames())
    changed = {*differing_months(stored, wanted), *differing_months(wanted, stored)}
    fact.replace_months(only_months(wanted, changed), list(changed))
    changes = correct_mart(fact, mart, months, f"{work_dir}/changes")
    note_due(mart, set())
    return published_changes(changes)


# ------------------------------------------------------------ a new zone lookup


def change_zones(edition: DataFrame, zones_path: str, fact: StoredTable, mart: StoredTable, work_dir: str) -> set:
    """Give every stored trip the zone names of a new edition of the zone lookup, and the mart too.

    ``edition`` is a zone lookup as ``zone_lookup`` types it.  One with repeated or NULL ids
    is refused before anything is changed.  Trips whose zone it lacks get NULL names; all
    other columns stay as stored.  Returns the months of the fact that were written: none
    if the same edition is applied again.
    """
    spark, zones = fact.spark, M.dim_zones(edition)
    if zones.groupBy("location_id").count().where("count > 1 or location_id is null").take(1):
        raise ValueError("the zone lookup has repeated or missing ids")
    known = spark.read.parquet(zones_path)
    if known.exceptAll(zones).union(zones.exceptAll(known)).take(1):
        zones.write.mode("overwrite").parquet(zones_path)
    fact.finish_interrupted()
    names = F.struct(*ZONE_NAMES)
    narrow = fact.stored().select(MONTH, "pickup_location_id", "dropoff_location_id", *ZONE_NAMES, names.alias("stored_names"))
    renamed = M.with_zone_names(narrow, zones).where(~names.eqNullSafe(F.col("stored_names")))
    months = {r[0] for r in renamed.select(MONTH).distinct().collect()}
    due = months | months_due(mart)
    if due:
        note_due(mart, due)
        trips = fact.stored().where(in_months(list(months))).drop(MONTH, BUCKET)
        fact.replace_months(M.with_zone_names(trips, zones), list(months))
        correct_mart(fact, mart, due, f"{work_dir}/changes")
        note_due(mart, set())
    return months
