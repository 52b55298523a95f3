"""Command line: ``spark-submit farebox/cli.py <command> ...`` or ``python -m farebox.cli``.

Commands:

    to-mart SOURCES LAKE TABLES OUTPUT          convert new monthly files, load them, build and test all models
    lake-report GREEN_PATH YELLOW_PATH OUTPUT   monthly location revenue from the lake
    build TABLES OUTPUT [--dev|--incremental]   store every model relation under OUTPUT, run the data tests
    sql OUTPUT QUERY                            query a stored build; its relations are views
    freshness TABLES [--as-of TIME]             age of each source's newest pickup; exit code 1 if one is too old
    run JOB TABLES [--show N]                   any job by name (see ``list``)
    list                                        the job names

TABLES is a folder of source tables; ``to-mart`` reads only the lookups from it.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date, datetime

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farebox")
    sub = parser.add_subparsers(dest="command", required=True)
    lake = sub.add_parser("lake-report", help="monthly location revenue from the lake folders")
    lake.add_argument("green_path")
    lake.add_argument("yellow_path")
    lake.add_argument("output")
    build = sub.add_parser("build", help="build and store every relation, then run the data tests")
    build.add_argument("tables")
    build.add_argument("output")
    build.add_argument("--dev", action="store_true", help="January 2019 pickups only")
    build.add_argument("--incremental", action="store_true", help="keep the stored fact and add newer trips")
    mart = sub.add_parser("to-mart", help="from monthly source files to the tested revenue mart")
    for name in ("sources", "lake", "tables", "output"):
        mart.add_argument(name)
    sql = sub.add_parser("sql", help="query a stored build")
    sql.add_argument("output")
    sql.add_argument("query")
    fresh = sub.add_parser("freshness", help="age of each source's newest pickup")
    fresh.add_argument("tables")
    fresh.add_argument("--as-of", type=datetime.fromisoformat, default=None, help="default: now")
    run = sub.add_parser("run", help="run one job over a folder of source tables")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    from farebox.plans import jobs
    from farebox.plans.registry import QUERIES

    if args.command == "list":
        print("\n".join(sorted(QUERIES)))
        return 0
    spark = SparkSession.builder.appName(f"farebox-{args.command}").getOrCreate()
    try:
        if args.command == "lake-report":
            jobs.lake_revenue_report(spark, args.green_path, args.yellow_path, args.output)
        elif args.command == "build":
            from farebox.plans import models
            from farebox.plans.build import build_models
            from farebox.plans.inputs import read_sources

            window = models.DEV_WINDOW if args.dev else None
            built = build_models(spark, read_sources(spark, args.tables), args.output, window, args.incremental)
            built.row_counts().show(truncate=False)
            tests = built.data_tests()
            tests.write.mode("overwrite").parquet(f"{args.output}/data_tests")
            spark.read.parquet(f"{args.output}/data_tests").show(40, truncate=False)
        elif args.command == "to-mart":
            from farebox import schemas
            from farebox.plans.audits import manifest
            from farebox.plans.lake_to_mart import source_files_to_mart
            from farebox.sources.tables import read_table

            spans = {k: tuple(map(date.fromisoformat, v)) for k, v in schemas.LAKE_MANIFEST.items()}
            zones, payments = (read_table(spark, args.tables, t) for t in ("taxi_zones", "payment_types"))
            source_files_to_mart(spark, manifest(spark, spans), args.sources, args.lake, args.output, zones, payments, datetime.now())
            for result in ("conversions", "freshness", "data_tests"):
                spark.read.parquet(f"{args.output}/{result}").show(100, truncate=False)
        elif args.command == "sql":
            from farebox.plans.build import open_views

            open_views(spark, args.output)
            spark.sql(args.query).show(100, truncate=False)
        elif args.command == "freshness":
            found = jobs.source_freshness(spark, args.tables, args.as_of or datetime.now()).collect()
            for r in found:
                print(r["service_type"], r["newest_pickup"], r["status"])
            return int(any(r["status"] == "error" for r in found))
        else:
            QUERIES[args.job](spark, args.tables).show(args.show, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
