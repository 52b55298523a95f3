"""The trip model: staging, union, deduplication, dimensions, fact and mart.

Each function takes DataFrames and returns a lazy DataFrame, so a chain of
them is one Catalyst plan: filters reach the Parquet scans, only used columns
are read, lookups are broadcast and the only wide shuffle is the
deduplication on the trip key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.casts import money, strict_int, whole_int_or_null
from farebox.functions.codes import vendor_name
from farebox.functions.keys import surrogate_key
from farebox.functions.times import duration_minutes, month_date, ns_to_timestamp
from farebox.operators.aggregate import mean, total
from farebox.operators.combine import union_sources
from farebox.operators.dedup import keep_first, keep_first_in_place
from farebox.operators.enrich import join_dimension, lookup
from farebox.operators.quality import assert_contract
from farebox.operators.staging import conform, require, time_window

# Pickup window of the development build: January 2019.
DEV_WINDOW = (datetime(2019, 1, 1), datetime(2019, 2, 1))


def stg_green(
    raw: DataFrame,
    window: tuple[datetime, datetime] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Stage typed raw green rows (as a typed load keeps them).

    Rows with no vendor are dropped.  Ids and passenger count are strict int
    casts; rate code, trip type and payment type are NULL unless a whole
    number in int range.  Distance and charges are rounded to three decimals.
    ``keep`` names raw columns carried along after the staged ones.
    """
    df = require(raw, "VendorID")
    cols = {
        "vendor_id": strict_int("VendorID"),
        "rate_code_id": whole_int_or_null("RatecodeID"),
        "pickup_location_id": strict_int("PULocationID"),
        "dropoff_location_id": strict_int("DOLocationID"),
        "pickup_datetime": F.col("lpep_pickup_datetime").cast(T.TimestampNTZType()),
        "dropoff_datetime": F.col("lpep_dropoff_datetime").cast(T.TimestampNTZType()),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast(T.StringType()),
        "passenger_count": strict_int("passenger_count"),
        "trip_distance": money("trip_distance"),
        "trip_type": whole_int_or_null("trip_type"),
        **{c: money(c) for c in S.CHARGES},
        "payment_type": whole_int_or_null("payment_type"),
        **{c: F.col(c) for c in keep},
    }
    out = conform(df, cols)
    return time_window(out, "pickup_datetime", *window) if window else out


def stg_yellow(
    raw: DataFrame,
    window: tuple[datetime, datetime] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Stage raw yellow rows: epoch-nanosecond times become wall-clock timestamps.

    Rows with no vendor are dropped; codes are strict int casts (an
    out-of-range value fails the job); money is rounded to three decimals.
    """
    df = require(raw, "VendorID")
    cols = {
        "vendor_id": strict_int("VendorID"),
        "rate_code_id": strict_int("RatecodeID"),
        "pickup_location_id": strict_int("PULocationID"),
        "dropoff_location_id": strict_int("DOLocationID"),
        "pickup_datetime": ns_to_timestamp("tpep_pickup_datetime"),
        "dropoff_datetime": ns_to_timestamp("tpep_dropoff_datetime"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast(T.StringType()),
        "passenger_count": strict_int("passenger_count"),
        "trip_distance": money("trip_distance"),
        **{c: money(c) for c in S.CHARGES if c != "ehail_fee"},
        "payment_type": strict_int("payment_type"),
        **{c: F.col(c) for c in keep},
    }
    out = conform(df, cols)
    return time_window(out, "pickup_datetime", *window) if window else out


def trips_unioned(green: DataFrame, yellow: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged green and yellow trips in one schema, labelled Green / Yellow.

    Yellow rows get trip type 1 and an e-hail fee of 0; green NULLs stay NULL.
    Duplicates are kept.  ``keep`` names extra columns both inputs carry.
    """
    columns = [c for c in S.UNIONED.fieldNames() if c != "service_type"] + list(keep)
    defaults = {
        "Yellow": {
            "trip_type": F.lit(1).cast(T.IntegerType()),
            "ehail_fee": F.lit(0).cast(S.MONEY),
        }
    }
    out = union_sources({"Green": green, "Yellow": yellow}, columns, defaults)
    return out.select(*S.UNIONED.fieldNames(), *keep)


def trips_deduplicated(
    unioned: DataFrame,
    payments: DataFrame,
    group_by: tuple[str, ...] = (),
    carry: tuple[str, ...] = (),
    in_place: bool = False,
) -> DataFrame:
    """Key each trip, label its payment type and keep one row per trip key.

    The survivor of a (vendor, pickup second, pickup zone, service) group has
    the earliest dropoff (NULL last); remaining ties go to the row smallest in
    the other output columns.  ``trip_id`` is the MD5 surrogate of the key.
    ``group_by`` adds key columns (such as a batch); ``carry`` names extra
    columns kept from the survivor, which also break any remaining tie.
    The key is hashed after deduplication, so only survivors pay for it.
    With ``in_place``, for trips that are stored or persisted, only those that share a
    key are sorted and moved; repeated keys are looked for at once.
    """
    labelled = lookup(
        unioned,
        payments,
        key="payment_type",
        dim_key="payment_type",
        label="description",
        out="payment_type_description",
    )
    columns = [c for c in S.TRIPS.fieldNames() if c != "trip_id"]
    ordered = labelled.select(*columns, *group_by, *carry)
    tiebreak = [c for c in columns if c not in (*S.TRIP_KEY, "dropoff_datetime")] + list(carry)
    keep = keep_first_in_place if in_place else keep_first
    survivors = keep(ordered, [*S.TRIP_KEY, *group_by], ["dropoff_datetime"], tiebreak)
    keyed = survivors.withColumn("trip_id", surrogate_key(*S.TRIP_KEY))
    return keyed.select(*S.TRIPS.fieldNames(), *group_by, *carry)


def dim_zones(zone_lookup: DataFrame) -> DataFrame:
    """Zone dimension: one row per zone id, names copied verbatim."""
    return zone_lookup.select(
        strict_int("locationid").alias("location_id"),
        F.col("borough"),
        F.col("zone"),
        F.col("service_zone"),
    )


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Name the pickup and dropoff zone of each trip; names that it already has are replaced."""
    for role in ("pickup", "dropoff"):
        named = {f"{role}_borough": "borough", f"{role}_zone": "zone"}
        trips = join_dimension(trips.drop(*named), zones, f"{role}_location_id", "location_id", named)
    return trips


def enrich_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zone names and the trip duration, in contract order."""
    return enrich_trips_with(trips, zones)


def enrich_trips_with(trips: DataFrame, zones: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``enrich_trips``, carrying the ``extra`` columns after the contract ones."""
    out = with_zone_names(trips, zones).withColumn(
        "trip_duration_minutes", duration_minutes("pickup_datetime", "dropoff_datetime")
    )
    return out.select(*S.FACT_CONTRACT.fieldNames(), *extra)


def fact_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The trip fact, checked against the 27-column contract before it is returned."""
    fact = enrich_trips(trips, zones)
    assert_contract(fact, S.FACT_CONTRACT)
    return fact


def dim_vendors(fact: DataFrame) -> DataFrame:
    """One row per vendor id seen in the fact, with its meter vendor name."""
    ids = fact.select("vendor_id").distinct()
    return ids.select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))


def zone_revenue_mart(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name, calendar month and service.

    Grouping is on the coalesced name, so ids that share a name merge and a
    missing zone is reported as ``Unknown Zone``.
    """
    grouped = fact.groupBy(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_date("pickup_datetime").alias("revenue_month"),
        F.col("service_type"),
    )
    measures = {
        "fare_amount": "revenue_monthly_fare",
        "extra": "revenue_monthly_extra",
        "mta_tax": "revenue_monthly_mta_tax",
        "tip_amount": "revenue_monthly_tip_amount",
        "tolls_amount": "revenue_monthly_tolls_amount",
        "ehail_fee": "revenue_monthly_ehail_fee",
        "improvement_surcharge": "revenue_monthly_improvement_surcharge",
        "total_amount": "revenue_monthly_total_amount",
    }
    return grouped.agg(
        *[total(src, out) for src, out in measures.items()],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        mean("passenger_count", "avg_monthly_passenger_count"),
        mean("trip_distance", "avg_monthly_trip_distance"),
    )
