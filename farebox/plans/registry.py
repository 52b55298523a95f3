"""Every job by name, for command-line runs and the test suite."""

from __future__ import annotations

from farebox.plans import jobs

QUERIES = {
    name: getattr(jobs, name)
    for name in (
        "stg_green_trips",
        "stg_yellow_trips",
        "trips_unioned",
        "trips_deduplicated",
        "dim_zones",
        "fact_trips",
        "dim_vendors",
        "monthly_zone_revenue",
        "seed_load",
        "lake_location_revenue",
        "pending_months",
        "lake_conversion_check",
        "load_rejects",
        "raw_row_counts",
        "source_freshness",
        "dedup_loss_by_file",
        "late_rows_by_file",
        "duplicate_raw_rows",
        "approx_distinct_trip_keys",
        "zone_relationship_orphans",
        "unmapped_codes",
        "zone_name_collisions",
        "pickup_high_water_mark",
        "monthly_dropoff_zone_revenue",
        "monthly_borough_revenue",
        "monthly_vendor_revenue",
        "monthly_payment_mix",
        "zone_pair_trip_counts",
        "revenue_reconciliation",
        "zone_revenue_year_over_year",
        "report_gap_by_month",
        "transform_build",
        "transform_build_dev",
        "data_tests",
        "monthly_backfill",
        "high_water_mark_losses",
        "revenue_restatement_history",
        "pickup_hour_profile",
        "fleet_peak_by_day",
        "fact_anomalies_by_month",
        "fact_partition_sizes",
    )
}
