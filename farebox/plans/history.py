"""How published figures change as later source files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.functions.times import month_date
from farebox.plans.backfill import batch_trips


def revenue_restatement_history(green: DataFrame, yellow: DataFrame, payments: DataFrame) -> DataFrame:
    """Each month's trips and revenue whenever a later month of source files changed them.

    A publication rests on the files of all months up to its own, so a later file can
    add trips to a month and can hold a better row of a trip that was known.  No
    publication is built: each trip tells when it came in and when its kept row changed,
    and these changes are summed up.  Figures that stay as they were give no row.
    """
    trips = batch_trips(green, yellow, payments)
    ranked = ["dropoff_datetime", *(c for c in S.TRIPS.fieldNames() if c not in (*S.TRIP_KEY, "trip_id", "dropoff_datetime"))]
    # The smallest such value is the row that deduplication keeps: ascending, with NULLs last.
    order = F.struct(*[x for c in ranked for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    by_file = Window.partitionBy("trip_id").orderBy("batch_month")
    kept = F.min(order).over(by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))["total_amount"]
    versions = trips.select(
        "service_type", month_date("pickup_datetime").alias("revenue_month"), F.col("batch_month").alias("published_month"), kept.alias("now"),
        F.row_number().over(by_file).alias("version"), "trip_id",
    )
    versions = versions.withColumn("before", F.lag("now").over(Window.partitionBy("trip_id").orderBy("version")))
    known = lambda c: F.col(c).isNotNull().cast("long")
    value = lambda c: F.coalesce(F.col(c), F.lit(0))
    key = ["service_type", "revenue_month"]
    changes = versions.groupBy(*key, "published_month").agg(
        F.count_if(F.col("version") == 1).alias("trips"), F.sum(known("now") - known("before")).alias("known"), F.sum(value("now") - value("before")).alias("amount")
    )
    so_far = Window.partitionBy(*key).orderBy("published_month")
    total = lambda c: F.sum(c).over(so_far)
    revenue = F.when(total("known") > 0, total("amount")).cast(S.MONEY_SUM)
    figures = changes.select(*key, "published_month", total("trips").alias("trips"), revenue.alias("revenue"))
    last = lambda c: F.lag(c).over(so_far)
    told = figures.select("*", last("trips").alias("trips_before"), last("revenue").alias("revenue_before"))
    same = F.col("trips").eqNullSafe(F.col("trips_before")) & F.col("revenue").eqNullSafe(F.col("revenue_before"))
    return told.where(~same).select(*key, "published_month", "trips", "revenue", (F.col("revenue") - F.col("revenue_before")).cast(T.DecimalType(38, 3)).alias("revenue_change"))
