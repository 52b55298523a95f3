"""Jobs: each takes a SparkSession and a folder of source tables and returns
its result as a DataFrame.

Jobs that maintain a stored table write it under a fresh run folder in the
shared checkpoint folder and return a scan of what they wrote.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas as S
from farebox.functions.casts import money
from farebox.operators.aggregate import high_water_mark, row_counts
from farebox.operators.combine import union_common
from farebox.plans import audits as A
from farebox.plans import backfill as B
from farebox.plans import history as H
from farebox.plans import models as M
from farebox.plans import reports as R
from farebox.plans.build import build_models, payment_codes_ok
from farebox.plans.fact_store import partition_sizes, read_fact, write_fact
from farebox.plans.inputs import Sources, read_sources
from farebox.sources.lake import conversion_check, file_schemas, read_layouts, schema_drift, with_columns_of
from farebox.sources.raw_load import green_rejects, split_rejects
from farebox.sources.tables import files_in, new_run_dir, read_table, store, table_path, write_parquet

# Moment at which source freshness is measured by default: the first instant
# after the last monthly file of the yellow service.
FRESHNESS_AS_OF = datetime(2019, 8, 1)


# ------------------------------------------------------------ lazy model chain


def staged_green(src: Sources, window=None) -> DataFrame:
    return M.stg_green(src.green_loaded, window).select(*S.STAGED_GREEN.fieldNames())


def staged_yellow(src: Sources, window=None) -> DataFrame:
    return M.stg_yellow(src.yellow, window).select(*S.STAGED_YELLOW.fieldNames())


def unioned(src: Sources, window=None) -> DataFrame:
    return M.trips_unioned(staged_green(src, window), staged_yellow(src, window))


def deduplicated(src: Sources, window=None) -> DataFrame:
    return M.trips_deduplicated(unioned(src, window), src.payment_lookup)


def fact(src: Sources, window=None) -> DataFrame:
    return M.fact_trips(deduplicated(src, window), M.dim_zones(src.zone_lookup))


def trips_with_surcharge(src: Sources) -> DataFrame:
    """Deduplicated trips with the congestion surcharge, which the fact leaves out."""
    keep = ("congestion_surcharge",)
    rows = M.trips_unioned(M.stg_green(src.green_loaded, keep=keep), M.stg_yellow(src.yellow, keep=keep), keep)
    rows = rows.withColumn("congestion_surcharge", money("congestion_surcharge"))
    return M.trips_deduplicated(rows, src.payment_lookup, carry=keep)


def store_fact(spark: SparkSession, fact_df: DataFrame, path: str) -> DataFrame:
    """Write the contract-checked fact partitioned by pickup month; return a scan of it."""
    write_fact(fact_df, path)
    return read_fact(spark, path)


# ------------------------------------------------------------ model queries


def stg_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged green trips: vendor required, columns renamed and typed."""
    return staged_green(read_sources(spark, tables_dir))


def stg_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged yellow trips: vendor required, nanosecond times converted."""
    return staged_yellow(read_sources(spark, tables_dir))


def trips_unioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both services' staged trips in one schema, duplicates kept."""
    return unioned(read_sources(spark, tables_dir))


def trips_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed, payment-labelled row per trip key."""
    return deduplicated(read_sources(spark, tables_dir))


def dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension."""
    return M.dim_zones(read_sources(spark, tables_dir).zone_lookup)


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the trip fact, check its contract and store it by pickup month."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "fact_trips")
    return store_fact(spark, fact(src), f"{run}/fact_trips")


def fact_partition_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trip fact, then report rows, files and bytes per pickup month."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "fact_partition_sizes")
    write_fact(fact(src), f"{run}/fact_trips")
    return partition_sizes(spark, f"{run}/fact_trips")


def dim_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the vendor dimension derived from the trip fact."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "dim_vendors")
    return store(M.dim_vendors(fact(src)), f"{run}/dim_vendors")


def monthly_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the monthly revenue mart per pickup zone name, month and service."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "monthly_zone_revenue")
    return store(M.zone_revenue_mart(fact(src)), f"{run}/monthly_zone_revenue")


# ------------------------------------------------------------ lookups and lake


def seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed zone and payment lookups; payment codes must be unique and set."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "seed_load")
    payments = store(src.payment_lookup, f"{run}/payment_lookup")
    if not payment_codes_ok(payments):
        raise ValueError("payment lookup has NULL or repeated payment_type codes")
    return store(src.zone_lookup, f"{run}/zone_lookup")


def lake_revenue_report(spark: SparkSession, green_path: str, yellow_path: str, output: str) -> DataFrame:
    """Write the monthly location revenue of both lake folders to ``output``, replacing earlier output.

    Files may differ in column order, letter case and types; a column that a file
    lacks is NULL for its rows.  What each file lacks or has besides the declared
    columns goes to ``output``-layouts.
    """
    layouts, parts = {}, {}
    for service, path, declared, time in (
        ("green", green_path, S.GREEN_DECLARED, "lpep_pickup_datetime"),
        ("yellow", yellow_path, S.YELLOW_DECLARED, "tpep_pickup_datetime"),
    ):
        schemas = file_schemas(spark, files_in(spark, path))
        layouts |= {(service, p): schema for p, schema in schemas.items()}
        rows = read_layouts(spark, schemas, lambda df: R.pickups(with_columns_of(df, declared), time))
        parts[service] = rows if rows is not None else R.pickups(spark.createDataFrame([], declared), time)
    drift = schema_drift(spark, layouts, {"green": S.GREEN_DECLARED, "yellow": S.YELLOW_DECLARED})
    write_parquet(drift.where("kind <> 'type'"), f"{output}-layouts")
    write_parquet(R.location_revenue(union_common(parts, parts["green"].columns)), output)
    return spark.read.parquet(output)


def lake_location_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per pickup location id and service from every raw lake row,
    written as a Parquet report that replaces earlier output."""
    run = new_run_dir(spark, "lake_location_revenue")
    return lake_revenue_report(
        spark,
        table_path(tables_dir, "green_trips"),
        table_path(tables_dir, "yellow_trips"),
        f"{run}/monthly_location_revenue",
    )


def pending_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest months whose converted object is not yet in the lake listing."""
    spans = {k: (date.fromisoformat(a), date.fromisoformat(b)) for k, (a, b) in S.LAKE_MANIFEST.items()}
    listing = read_table(spark, tables_dir, "lake_objects")
    return A.pending_months(A.manifest(spark, spans), listing)


def lake_conversion_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source file's rows against those the converter logged, to find months to convert again."""
    src = read_sources(spark, tables_dir)
    files = src.green.select("source_file").unionByName(src.yellow.select("source_file"))
    return conversion_check(files, read_table(spark, tables_dir, "lake_objects"), read_table(spark, tables_dir, "conversion_log"))


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw green rows a typed load skips, with the file and first failing column."""
    return green_rejects(read_sources(spark, tables_dir).green)


def raw_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the raw green (typed load) and raw yellow tables."""
    src = read_sources(spark, tables_dir)
    return row_counts({"green_tripdata": split_rejects(src.green)[0], "yellow_tripdata": src.yellow})


def source_freshness(spark: SparkSession, tables_dir: str, as_of: datetime = FRESHNESS_AS_OF) -> DataFrame:
    """How old each source's newest raw pickup is at ``as_of``: pass, warn or error."""
    src = read_sources(spark, tables_dir)
    return A.source_freshness(src.green, src.yellow, as_of)


# ------------------------------------------------------------ audits


def dedup_loss_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rejected, vendor-less and staged rows and distinct trip keys."""
    src = read_sources(spark, tables_dir)
    return A.dedup_loss_by_file(src.green, src.yellow)


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: pickups before or after the file's own month, or unreadable."""
    src = read_sources(spark, tables_dir)
    return A.late_rows_by_file(src.green, src.yellow)


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: whole-row repeats."""
    src = read_sources(spark, tables_dir)
    return A.duplicate_raw_rows(src.green, src.yellow)


def approx_distinct_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trip keys per service and pickup month of the staged rows."""
    return A.approx_distinct_trip_keys(unioned(read_sources(spark, tables_dir)))


def zone_relationship_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips whose pickup or dropoff zone id has no zone dimension row."""
    src = read_sources(spark, tables_dir)
    return A.zone_relationship_orphans(fact(src), M.dim_zones(src.zone_lookup))


def unmapped_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips per service with a vendor, payment or zone code missing from its lookup."""
    src = read_sources(spark, tables_dir)
    return A.unmapped_codes(fact(src), src.payment_lookup, src.zone_lookup)


def zone_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone names shared by several ids, whose revenue the name-keyed mart merges."""
    src = read_sources(spark, tables_dir)
    return A.zone_name_collisions(src.zone_lookup, fact(src))


def pickup_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest pickup in the trip fact, the mark for the next incremental load."""
    # Deduplication keeps a row of every pickup time, so the staged rows have the same newest one.
    return high_water_mark(unioned(read_sources(spark, tables_dir)), "pickup_datetime")


# ------------------------------------------------------------ fact reports


def monthly_dropoff_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per dropoff zone name and service."""
    return R.monthly_dropoff_zone_revenue(fact(read_sources(spark, tables_dir)))


def monthly_borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per pickup borough and service."""
    return R.monthly_borough_revenue(fact(read_sources(spark, tables_dir)))


def monthly_vendor_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and revenue per vendor and service with vendor names."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "monthly_vendor_revenue")
    stored = store_fact(spark, fact(src), f"{run}/fact_trips")
    return R.monthly_vendor_revenue(stored, M.dim_vendors(stored))


def monthly_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, tips and revenue per payment type and service."""
    return R.monthly_payment_mix(fact(read_sources(spark, tables_dir)))


def zone_pair_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, duration and revenue per pickup-dropoff zone pair and month."""
    return R.zone_pair_trip_counts(fact(read_sources(spark, tables_dir)))


def pickup_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean duration and revenue per pickup hour of day, month and service."""
    return R.pickup_hour_profile(fact(read_sources(spark, tables_dir)))


def fleet_peak_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips under way at once per service and day, to know how many taxis are needed."""
    return R.fleet_peak_by_day(fact(read_sources(spark, tables_dir)))


def fact_anomalies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and service: refunds, zero fares and distances, reversed times, bad totals."""
    return R.fact_anomalies_by_month(trips_with_surcharge(read_sources(spark, tables_dir)))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone revenue mart reconciled with the fact per month and service."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "revenue_reconciliation")
    stored = store_fact(spark, fact(src), f"{run}/fact_trips")
    return R.revenue_reconciliation(stored, M.zone_revenue_mart(stored))


def report_gap_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lake report against the modelled fact per month and service."""
    src = read_sources(spark, tables_dir)
    return R.report_gap_by_month(src.green, src.yellow, fact(src))


def zone_revenue_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's monthly revenue and trips beside those of a year earlier."""
    return R.zone_revenue_year_over_year(monthly_zone_revenue(spark, tables_dir))


# ------------------------------------------------------------ builds


def transform_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store every relation, run the data tests, report rows per relation."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "transform_build")
    build = build_models(spark, src, run)
    write_parquet(build.data_tests(), f"{run}/data_tests")
    return build.row_counts()


def transform_build_dev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full build on January 2019 pickups only, rows per relation."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "transform_build_dev")
    return build_models(spark, src, run, window=M.DEV_WINDOW).row_counts()


def data_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or fail and a failure count for each declared data test of the build."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "data_tests")
    build = build_models(spark, src, run)
    return store(build.data_tests(), f"{run}/data_tests")


# ------------------------------------------------------------ incremental


def monthly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the stored fact with one incremental run per source-file month."""
    src = read_sources(spark, tables_dir)
    run = new_run_dir(spark, "monthly_backfill")
    fact_path = f"{run}/fact_trips"
    B.monthly_backfill(
        spark, src.green, src.yellow, src.payment_lookup, M.dim_zones(src.zone_lookup),
        fact_path, f"{run}/batches",
    )
    return read_fact(spark, fact_path)


def high_water_mark_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: trips the month-by-month backfill loads and loses to the mark."""
    src = read_sources(spark, tables_dir)
    return B.high_water_mark_losses(src.green, src.yellow, src.payment_lookup)


def revenue_restatement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue changed with every later month of source files."""
    src = read_sources(spark, tables_dir)
    return H.revenue_restatement_history(src.green, src.yellow, src.payment_lookup)
