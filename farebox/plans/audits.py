"""Audits of the raw files and the model: where rows go and why.

Each audit is one or two aggregations whose inputs are scanned once; per-file
outputs have one row per source file and per-code outputs one row per code.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.times import month_date, ns_to_timestamp, ntz_literal, to_wall_clock
from farebox.operators.quality import freshness_status, age_hours, relationships
from farebox.sources.raw_load import REJECT_COLUMN, typed_with_reasons


# ------------------------------------------------------------------ raw files


def _pickup(green: DataFrame) -> F.Column:
    return to_wall_clock("lpep_pickup_datetime", green.schema["lpep_pickup_datetime"].dataType)


def staging_status(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Every raw row with its file, its fate in loading and staging, and its trip key.

    ``status`` is ``rejected`` (a value fails the typed load; green only),
    ``no_vendor`` (loaded but no vendor) or ``staged``.
    """
    g = typed_with_reasons(green, keep=("source_file",))
    g = g.select(
        "source_file",
        F.when(F.col(REJECT_COLUMN).isNotNull(), F.lit("rejected"))
        .when(F.col("VendorID").isNull(), F.lit("no_vendor"))
        .otherwise(F.lit("staged")).alias("status"),
        F.col("VendorID").alias("vendor"),
        F.col("lpep_pickup_datetime").alias("pickup"),
        F.col("PULocationID").alias("zone"),
    )
    y = yellow.select(
        "source_file",
        F.when(F.col("VendorID").isNull(), F.lit("no_vendor")).otherwise(F.lit("staged")).alias("status"),
        F.col("VendorID").alias("vendor"),
        ns_to_timestamp("tpep_pickup_datetime").alias("pickup"),
        F.col("PULocationID").alias("zone"),
    )
    return g.unionByName(y)


def dedup_loss_by_file(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Per source file: raw, rejected, vendor-less and staged rows, and distinct trip keys.

    The first aggregation collapses each file's rows to one row per (status,
    trip key) with a count; the second sums per file.  Both combine map-side.
    """
    rows = staging_status(green, yellow)
    staged = F.col("status") == "staged"
    keyed = rows.select(
        "source_file",
        "status",
        *[F.when(staged, F.col(c)).alias(c) for c in ("vendor", "pickup", "zone")],
    )
    per_key = keyed.groupBy("source_file", "status", "vendor", "pickup", "zone").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_file = per_key.groupBy("source_file").agg(
        F.sum("n").cast(T.LongType()).alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == "rejected", F.col("n"))), F.lit(0)).cast(T.LongType()).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == "no_vendor", F.col("n"))), F.lit(0)).cast(T.LongType()).alias("no_vendor_rows"),
        F.coalesce(F.sum(F.when(staged, F.col("n"))), F.lit(0)).cast(T.LongType()).alias("staged_rows"),
        F.count_if(staged).cast(T.LongType()).alias("distinct_keys"),
    )
    return per_file.withColumn("duplicate_rows", F.col("staged_rows") - F.col("distinct_keys"))


def file_month(source_file) -> F.Column:
    """First day of the ``YYYY-MM`` month named in a source file name."""
    ym = F.regexp_extract(source_file, r"(\d{4})-(\d{2})", 0)
    return F.to_date(F.concat(ym, F.lit("-01")))


def late_rows_by_file(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Per source file: pickups before, after or outside readable range of its month."""
    g = green.select("source_file", _pickup(green).alias("pickup"))
    y = yellow.select("source_file", ns_to_timestamp("tpep_pickup_datetime").alias("pickup"))
    rows = g.unionByName(y)
    start = file_month(F.col("source_file")).cast(T.TimestampNTZType())
    end = F.add_months(file_month(F.col("source_file")), 1).cast(T.TimestampNTZType())
    p = F.col("pickup")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(p < start).cast(T.LongType()).alias("before_month"),
        F.count_if(p >= end).cast(T.LongType()).alias("after_month"),
        F.count_if(p.isNull()).cast(T.LongType()).alias("no_pickup"),
        F.min(p).alias("earliest_pickup"),
        F.max(p).alias("latest_pickup"),
    )


def duplicate_raw_rows(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Whole-row repeats per source file, comparing stored values (NULL equals NULL).

    Rows are grouped on every column (the file name among them) with map-side
    combining, so a row repeated many times costs one partial row per task.
    """
    parts = []
    for df in (green, yellow):
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(copies.select("source_file", "n"))
    copies = parts[0].unionByName(parts[1])
    return copies.groupBy("source_file").agg(
        F.sum("n").cast(T.LongType()).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast(T.LongType()).alias("repeated_rows"),
        F.count_if(F.col("n") >= 2).cast(T.LongType()).alias("rows_with_copies"),
    )


def approx_distinct_trip_keys(unioned: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Cheap per service and pickup month estimate of distinct trip keys.

    HyperLogLog++ sketches merge map-side, so no trip key crosses the network;
    at 1% relative standard error, 5% is five standard errors.
    """
    key = F.struct("vendor_id", "pickup_datetime", "pickup_location_id")
    agg = unioned.groupBy(
        F.col("service_type"), month_date("pickup_datetime").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.approx_count_distinct(key, relative_error).cast(T.LongType()).alias("approx_distinct_keys"),
    )
    return agg.withColumn(
        "approx_duplicate_share",
        F.lit(1.0) - F.col("approx_distinct_keys").cast("double") / F.col("staged_rows"),
    )


# ------------------------------------------------------------------ freshness


def source_freshness(green: DataFrame, yellow: DataFrame, as_of: datetime) -> DataFrame:
    """Age of each source's newest raw pickup at ``as_of``: pass, warn (>24 h), error (>48 h)."""
    g = green.agg(F.max(_pickup(green)).alias("newest_pickup"))
    y = yellow.agg(F.max(F.col("tpep_pickup_datetime")).alias("ns")).select(
        ns_to_timestamp("ns").alias("newest_pickup")
    )
    both = g.select(F.lit("green").alias("service_type"), "newest_pickup").unionByName(
        y.select(F.lit("yellow").alias("service_type"), "newest_pickup")
    )
    age = age_hours(ntz_literal(as_of), F.col("newest_pickup"))
    return both.select(
        "service_type", "newest_pickup", age.alias("age_hours"),
        freshness_status(age, 24, 48).alias("status"),
    )


# ------------------------------------------------------------------ fact and lookups


def zone_relationship_orphans(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows whose pickup or dropoff zone id is missing from the zone dimension."""
    roles = [F.struct(F.lit(r).alias("role"), F.col(f"{r}_location_id").alias("location_id")) for r in ("pickup", "dropoff")]
    # Both roles come from one pass, so the fact is built once.
    ids = fact.select("trip_id", F.inline(F.array(*roles)))
    return relationships(ids, "location_id", zones, "location_id")


def unmapped_codes(fact: DataFrame, payments: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per service whose vendor, payment or zone code has no lookup entry.

    One scan of the fact: the lookups are broadcast as key sets, each row
    emits one (kind, code) pair per unmapped code, and the pairs are counted
    with map-side combining.
    """
    pay = (payments.select(F.col("payment_type").cast("int").alias("__p")).distinct())
    zone_ids = zones.select(F.col("locationid").cast("int").alias("__z")).distinct()
    pz = (zone_ids.withColumnRenamed("__z", "__pz"))
    dz = (zone_ids.withColumnRenamed("__z", "__dz"))
    j = (
        fact.select("service_type", "vendor_id", "payment_type", "pickup_location_id", "dropoff_location_id")
        .join(pay, F.col("payment_type") == F.col("__p"), "left")
        .join(pz, F.col("pickup_location_id") == F.col("__pz"), "left")
        .join(dz, F.col("dropoff_location_id") == F.col("__dz"), "left")
    )
    known_vendors = list(S.VENDOR_NAMES)
    pairs = F.array(
        F.when(F.col("vendor_id").isNotNull() & ~F.col("vendor_id").isin(known_vendors),
               F.struct(F.lit("vendor").alias("kind"), F.col("vendor_id").alias("code"))),
        F.when(F.col("payment_type").isNotNull() & F.col("__p").isNull(),
               F.struct(F.lit("payment_type").alias("kind"), F.col("payment_type").alias("code"))),
        F.when(F.col("pickup_location_id").isNotNull() & F.col("__pz").isNull(),
               F.struct(F.lit("pickup_zone").alias("kind"), F.col("pickup_location_id").alias("code"))),
        F.when(F.col("dropoff_location_id").isNotNull() & F.col("__dz").isNull(),
               F.struct(F.lit("dropoff_zone").alias("kind"), F.col("dropoff_location_id").alias("code"))),
    )
    exploded = j.select("service_type", F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("p"))
    return exploded.groupBy(
        F.col("p.kind").alias("code_kind"), F.col("p.code").alias("code"), F.col("service_type")
    ).agg(F.count(F.lit(1)).alias("trips"))


def zone_name_collisions(zones: DataFrame, fact: DataFrame) -> DataFrame:
    """Zone names held by several zone ids, with the ids, boroughs and fact trips.

    The fact is first reduced to a trip count per pickup id (map-side
    combined), then joined to the few colliding ids.
    """
    z = zones.select(F.col("locationid").cast("int").alias("location_id"), "zone", "borough")
    shared = z.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("location_id")).alias("location_ids"),
        F.array_sort(F.collect_set("borough")).alias("boroughs"),
    ).where(F.col("n") >= 2).drop("n")
    per_id = fact.groupBy(F.col("pickup_location_id").alias("__id")).agg(F.count(F.lit(1)).alias("trips"))
    ids = shared.select("zone", F.explode("location_ids").alias("__id"))
    counted = ids.join(per_id, "__id", "left").groupBy("zone").agg(
        F.coalesce(F.sum("trips"), F.lit(0)).cast(T.LongType()).alias("fact_trips_count")
    )
    return shared.join(counted, "zone", "left").select(
        "zone", "location_ids", "boroughs",
        F.coalesce(F.col("fact_trips_count"), F.lit(0)).cast(T.LongType()).alias("fact_trips_count"),
    )


# ------------------------------------------------------------------ lake manifest


def manifest(spark: SparkSession, spans: dict[str, tuple[date, date]]) -> DataFrame:
    """One row per (service, month) of the expected monthly files.

    ``spans`` maps a lower-case service name to its first and last month.
    Columns: ``service_type``, ``year``, ``month``, ``object_key``.
    """
    rows = [(svc, first, last) for svc, (first, last) in spans.items()]
    spec = spark.createDataFrame(rows, "service_type string, first date, last date")
    months = spec.select(
        "service_type",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    return months.select(
        "service_type",
        F.year("m").alias("year"),
        F.month("m").alias("month"),
        F.format_string(
            "%s/%s_tripdata_%04d-%02d.parquet",
            F.col("service_type"), F.col("service_type"), F.year("m"), F.month("m"),
        ).alias("object_key"),
    )


def pending_months(expected: DataFrame, lake_objects: DataFrame) -> DataFrame:
    """Manifest months whose exact object key is not in the lake listing.

    Keys match exactly (case counts); size and content are not compared.
    """
    keys = lake_objects.select(F.col("key").alias("object_key")).distinct()
    return expected.join(keys, "object_key", "left_anti").select(
        "service_type", "year", "month", "object_key"
    )
