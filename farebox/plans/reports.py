"""Revenue reports over the raw lake rows and over the trip fact.

All reports are single ``groupBy`` aggregations: Spark combines map-side
before the shuffle, so a hot zone or month costs one partial row per task, and
the outputs are small (zones x months x services).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.times import month_date, month_start, to_wall_clock
from farebox.operators.aggregate import mean, total
from farebox.operators.combine import union_common

# Charges summed by the lake report, with their output names.
LAKE_MEASURES = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
    "congestion_surcharge": "revenue_monthly_congestion_surcharge",
}


_LAKE_COLUMNS = [*LAKE_MEASURES, "passenger_count", "trip_distance"]


def pickups(raw: DataFrame, time_column: str) -> DataFrame:
    """Raw rows of one service with their pickup as a wall-clock timestamp, NULL unless valid.

    Columns: ``pickup``, ``PULocationID`` and the measures that both services have, as
    double.  Times and numbers may be stored in any type.
    """
    time = to_wall_clock(time_column, raw.select(time_column).schema.fields[0].dataType)
    return raw.select(
        time.alias("pickup"),
        F.col("PULocationID").cast(T.LongType()).alias("PULocationID"),
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in _LAKE_COLUMNS],
    )


def lake_pickups(green: DataFrame, yellow: DataFrame, labels=("green", "yellow")) -> DataFrame:
    """Every raw row of both services, as ``pickups`` gives it, with its ``service_type``."""
    rows = {labels[0]: pickups(green, "lpep_pickup_datetime"), labels[1]: pickups(yellow, "tpep_pickup_datetime")}
    return union_common(rows, ["pickup", "PULocationID", *_LAKE_COLUMNS])


def lake_location_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Monthly revenue per pickup location id and service from every raw row.

    No vendor filter and no deduplication; repeats count.  ``revenue_month``
    is midnight on the first day of the pickup month (NULL for an unreadable
    pickup).  Sums and means are over non-NULL values.
    """
    return location_revenue(lake_pickups(green, yellow))


def location_revenue(rows: DataFrame) -> DataFrame:
    """Monthly revenue per location and service of ``lake_pickups`` rows."""
    return rows.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        month_start("pickup").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *[total(src, out) for src, out in LAKE_MEASURES.items()],
        mean("passenger_count", "avg_monthly_passenger_count"),
        mean("trip_distance", "avg_monthly_trip_distance"),
    )


def monthly_dropoff_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per dropoff zone name (``Unknown Zone`` if none) and service."""
    grouped = fact.groupBy(
        F.coalesce(F.col("dropoff_zone"), F.lit("Unknown Zone")).alias("dropoff_zone"),
        month_date("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_amount", "revenue_monthly_fare"),
        total("total_amount", "revenue_monthly_total_amount"),
        mean("trip_duration_minutes", "avg_trip_duration_minutes"),
    )


def monthly_borough_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup borough (NULL for unmatched zones) and service."""
    grouped = fact.groupBy(
        F.col("pickup_borough"),
        month_date("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    )
    return grouped.agg(
        F.count(F.lit(1)).alias("trips"),
        total("fare_amount", "revenue_monthly_fare"),
        total("tip_amount", "revenue_monthly_tip_amount"),
        total("total_amount", "revenue_monthly_total_amount"),
    )


def monthly_vendor_revenue(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Monthly trips and revenue per vendor and service, named from the vendor dimension."""
    agg = fact.groupBy(
        F.col("vendor_id"),
        month_date("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        total("total_amount", "revenue_monthly_total_amount"),
        mean("trip_distance", "avg_trip_distance"),
    )
    names = (vendors.select(F.col("vendor_id").alias("__v"), "vendor_name"))
    joined = agg.join(names, agg["vendor_id"].eqNullSafe(names["__v"]), "left")
    return joined.select(
        "vendor_id", "vendor_name", "revenue_month", "service_type",
        "trips", "revenue_monthly_total_amount", "avg_trip_distance",
    )


def monthly_payment_mix(fact: DataFrame) -> DataFrame:
    """Monthly trips, tips and revenue per payment type and service, with trip share.

    ``trip_share`` divides by all trips of the month and service; that window
    runs over the small aggregated result, not over trips.
    """
    agg = fact.groupBy(
        F.col("payment_type"),
        month_date("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        F.max("payment_type_description").alias("payment_type_description"),
        F.count(F.lit(1)).alias("trips"),
        total("tip_amount", "revenue_monthly_tip_amount"),
        total("total_amount", "revenue_monthly_total_amount"),
    )
    month = Window.partitionBy("revenue_month", "service_type")
    return agg.select(
        "payment_type", "payment_type_description", "revenue_month", "service_type", "trips",
        "revenue_monthly_tip_amount", "revenue_monthly_total_amount",
        (F.col("trips").cast("double") / F.sum("trips").over(month)).alias("trip_share"),
    )


def zone_pair_trip_counts(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and revenue per pickup-dropoff zone pair and month."""
    return fact.groupBy(
        F.col("pickup_location_id"),
        F.col("dropoff_location_id"),
        month_date("pickup_datetime").alias("revenue_month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        mean("trip_duration_minutes", "avg_trip_duration_minutes"),
        total("total_amount", "revenue_total_amount"),
    )


def _fact_by_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy(
        month_date("pickup_datetime").alias("revenue_month"), F.col("service_type")
    ).agg(
        F.count(F.lit(1)).alias("fact_trips_count"),
        F.sum("total_amount").cast(T.DecimalType(38, 3)).alias("fact_total_amount"),
    )


def revenue_reconciliation(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Fact and mart totals per month and service; counts and amounts must agree."""
    f = _fact_by_month(fact)
    m = mart.groupBy(F.col("revenue_month").alias("__m"), F.col("service_type").alias("__s")).agg(
        F.sum("total_monthly_trips").cast(T.LongType()).alias("mart_trips_count"),
        F.sum("revenue_monthly_total_amount").cast(T.DecimalType(38, 3)).alias("mart_total_amount"),
    )
    cond = f["revenue_month"].eqNullSafe(m["__m"]) & f["service_type"].eqNullSafe(m["__s"])
    j = f.join(m, cond, "left")
    return j.select(
        "revenue_month", "service_type", "fact_trips_count", "mart_trips_count",
        "fact_total_amount", "mart_total_amount",
        (F.col("fact_total_amount") - F.col("mart_total_amount")).cast(T.DecimalType(38, 3)).alias("difference"),
    )


def report_gap_by_month(green: DataFrame, yellow: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw lake rows against the modelled fact, per pickup month and service."""
    raw = lake_pickups(green, yellow, labels=("Green", "Yellow")).groupBy(
        month_date("pickup").alias("revenue_month"), F.col("service_type")
    ).agg(
        F.count(F.lit(1)).alias("raw_trips"),
        F.sum("total_amount").alias("raw_total_amount"),
    )
    f = _fact_by_month(fact).withColumnsRenamed({"revenue_month": "__m", "service_type": "__s"})
    cond = raw["revenue_month"].eqNullSafe(f["__m"]) & raw["service_type"].eqNullSafe(f["__s"])
    j = raw.join(f, cond, "full_outer")
    raw_trips = F.coalesce(F.col("raw_trips"), F.lit(0)).cast(T.LongType())
    fact_trips = F.coalesce(F.col("fact_trips_count"), F.lit(0)).cast(T.LongType())
    return j.select(
        F.coalesce(F.col("revenue_month"), F.col("__m")).alias("revenue_month"),
        F.coalesce(F.col("service_type"), F.col("__s")).alias("service_type"),
        raw_trips.alias("raw_trips"),
        F.col("raw_total_amount"),
        fact_trips.alias("fact_trips_count"),
        F.col("fact_total_amount"),
        (raw_trips - fact_trips).alias("gap_trips"),
        (F.col("raw_total_amount") - F.col("fact_total_amount").cast("double")).alias("gap_amount"),
    )


def pickup_hour_profile(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and revenue per pickup hour of day, month and service."""
    return fact.groupBy(
        F.hour("pickup_datetime").alias("pickup_hour"),
        month_date("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        mean("trip_duration_minutes", "avg_trip_duration_minutes"),
        total("total_amount", "revenue_total_amount"),
    )


def fact_anomalies_by_month(trips: DataFrame) -> DataFrame:
    """Per pickup month and service: deduplicated trips whose values look wrong.

    Counts trips with a negative total (refunds), a zero fare, a zero
    distance, a dropoff before the pickup, no dropoff, and a total that
    differs from the sum of its parts, the congestion surcharge included; all are kept in the fact, so this
    shows how much of each month's revenue rests on them.
    """
    parts = sum((F.coalesce(F.col(c), F.lit(0)) for c in (
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "congestion_surcharge"
    )), F.lit(0))
    return trips.groupBy(
        month_date("pickup_datetime").alias("revenue_month"), F.col("service_type")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("total_amount") < 0).cast(T.LongType()).alias("negative_total"),
        F.count_if(F.col("fare_amount") == 0).cast(T.LongType()).alias("zero_fare"),
        F.count_if(F.col("trip_distance") == 0).cast(T.LongType()).alias("zero_distance"),
        F.count_if(F.col("dropoff_datetime") < F.col("pickup_datetime")).cast(T.LongType()).alias("dropoff_before_pickup"),
        F.count_if(F.col("dropoff_datetime").isNull()).cast(T.LongType()).alias("no_dropoff"),
        F.count_if(F.col("total_amount") != parts).cast(T.LongType()).alias("total_mismatch"),
    )


def zone_revenue_year_over_year(mart: DataFrame) -> DataFrame:
    """Each zone's monthly revenue and trips beside those of the same month a year earlier.

    A zone without trips in one of the two months counts as 0 there if the service had
    any that month, so zones that lost all their trips are listed too; where the
    service has no figures at all they are NULL.  A NULL revenue stays NULL.
    """
    key = ["pickup_zone", "revenue_month", "service_type"]
    figures = F.struct(F.col("revenue_monthly_total_amount").alias("revenue"), F.col("total_monthly_trips").alias("trips"))
    month_later = F.add_months("revenue_month", 12)
    # Each figure stands once in its own month and once in that of the year after.
    both = F.inline(F.array(
        F.struct(F.col("revenue_month").alias("revenue_month"), figures.alias("now"), F.lit(None).cast("struct<revenue:decimal(28,3),trips:bigint>").alias("before")),
        F.struct(month_later.alias("revenue_month"), F.lit(None).cast("struct<revenue:decimal(28,3),trips:bigint>").alias("now"), figures.alias("before")),
    ))
    # The mart has one row for each key, so there is at most one figure to take.
    each = mart.select("pickup_zone", "service_type", both).groupBy(*key).agg(F.max("now").alias("now"), F.max("before").alias("before"))
    months = mart.select("service_type", "revenue_month").distinct()
    earlier = months.select("service_type", month_later.alias("revenue_month"), F.lit(True).alias("known_before"))
    rows = each.join(months, ["service_type", "revenue_month"]).join(earlier, ["service_type", "revenue_month"], "left")
    money, none = "decimal(28,3)", F.lit(0)
    before = lambda c: F.when(F.col("before").isNotNull(), F.col("before")[c]).when(F.col("known_before"), none)
    now = lambda c: F.when(F.col("now").isNotNull(), F.col("now")[c]).otherwise(none)
    found = rows.select(*key, now("revenue").cast(money).alias("revenue"), before("revenue").cast(money).alias("revenue_year_before"), now("trips").cast("bigint").alias("trips"), before("trips").cast("bigint").alias("trips_year_before"))
    change = (F.col("revenue") - F.col("revenue_year_before")).cast("decimal(38,3)")
    share = F.when(F.col("revenue_year_before") != 0, F.lit(100.0) * change.cast("double") / F.col("revenue_year_before").cast("double"))
    return found.select(*key, "revenue", "revenue_year_before", change.alias("revenue_change"), share.alias("revenue_change_pct"), "trips", "trips_year_before")


def fleet_peak_by_day(fact: DataFrame) -> DataFrame:
    """The most trips under way at once, per service and day with pickups, and since when.

    A trip is under way from its pickup up to its dropoff, which doesn't count any more.
    Trips without a dropoff after their pickup are left out.  Trips still under way at
    midnight count for the new day: the changes of all earlier days add up to them, so
    each day is counted on its own, from one row for each instant at which trips begin
    or end.
    """
    trips = fact.where("dropoff_datetime > pickup_datetime")
    change = lambda time, n: F.struct(F.col(time).alias("at"), F.lit(n).alias("change"), F.lit(max(n, 0)).alias("started"))
    sums = [F.sum(c).alias(c) for c in ("change", "started")]
    instants = trips.select("service_type", F.inline(F.array(change("pickup_datetime", 1), change("dropoff_datetime", -1)))).groupBy("service_type", "at").agg(*sums)
    instants = instants.withColumn("pickup_date", F.to_date("at"))
    earlier = Window.partitionBy("service_type").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy("service_type", "pickup_date").agg(F.sum("change").alias("change"))
    midnights = days.select(
        "service_type", F.col("pickup_date").cast(T.TimestampNTZType()).alias("at"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change"), F.lit(0).cast("long").alias("started"), "pickup_date",
    )
    changes = instants.unionByName(midnights).groupBy("service_type", "pickup_date", "at").agg(*sums)
    so_far = Window.partitionBy("service_type", "pickup_date").orderBy("at")
    under_way = changes.withColumn("trips", F.sum("change").over(so_far))
    peaks = under_way.groupBy("service_type", "pickup_date").agg(
        F.sum("started").alias("trips_started"), F.min(F.struct((-F.col("trips")).alias("fewest"), "at")).alias("peak")
    )
    return peaks.where("trips_started > 0").select("service_type", "pickup_date", "trips_started", (-F.col("peak.fewest")).alias("peak_trips"), F.col("peak.at").alias("peak_start"))
