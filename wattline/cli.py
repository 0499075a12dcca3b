"""Command-line entry point for the batch jobs and reports.

    python -m wattline.cli ingest --tables DIR --files 'landing/*.csv' --readings OUT --quarantine OUT
    python -m wattline.cli report --tables DIR --anchor 2024-03-01 --count 60 --export OUT [--summary OUT]
    python -m wattline.cli backfill --tables DIR --anchors 2024-01-01,2024-02-01 --count 30 --export OUT
    python -m wattline.cli data-file --tables DIR --anchor 2024-06-01 --out OUT [--date-pattern dd.MM.yyyy]
    python -m wattline.cli refresh --tables DIR --readings TABLE --summary TABLE
    python -m wattline.cli query NAME --tables DIR --out OUT [--format parquet|csv]

``--tables`` is a folder holding the input tables as ``<table>.parquet``.
Set ``spark.checkpoint.dir`` (for example with ``--conf``) to a shared folder
when running on a cluster.
"""

from __future__ import annotations

import argparse
import json

from wattline.plans import jobs, queries
from wattline.plans.inputs import MeterInputs
from wattline.functions.formatting import EXPORT_HEADER, SOURCE_DATE_FORMAT
from wattline.operators.report import export_fields, usage_report
from wattline.operators.roster import select_meters
from wattline.operators.search import search_readings
from wattline.session import build_session
from wattline.sources.export import write_usage_lines


def _session(args):
    extra = dict(item.partition("=")[::2] for item in args.conf or [])
    return build_session(args.master, shuffle_partitions=args.shuffle_partitions, extra_conf=extra)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wattline")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--conf", action="append", help="KEY=VALUE Spark setting")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="load landed interval files into the readings table")
    ingest.add_argument("--tables", required=True)
    ingest.add_argument("--files", required=True, nargs="+")
    ingest.add_argument("--readings", required=True)
    ingest.add_argument("--quarantine", required=True)

    report = sub.add_parser("report", help="usage report export (and summary store upsert)")
    report.add_argument("--tables", required=True)
    report.add_argument("--readings", help="readings table; default: merge the tables' lines and store")
    report.add_argument("--anchor", required=True)
    report.add_argument("--count", type=int, default=60)
    report.add_argument("--increment", type=int, default=1)
    report.add_argument("--export", required=True)
    report.add_argument("--summary")
    report.add_argument("--allowlist", help="name of a meter allowlist; default: the whole roster")

    backfill = sub.add_parser("backfill", help="usage reports for several anchors")
    backfill.add_argument("--tables", required=True)
    backfill.add_argument("--anchors", required=True, help="comma-separated dates")
    backfill.add_argument("--count", type=int, default=30)
    backfill.add_argument("--export", required=True)

    data_file = sub.add_parser("data-file", help="usage data file for delivery: all roster meters in one ordered file")
    data_file.add_argument("--tables", required=True)
    data_file.add_argument("--readings", help="readings table; default: merge the tables' lines and store")
    data_file.add_argument("--anchor", required=True)
    data_file.add_argument("--count", type=int, default=90)
    data_file.add_argument("--header", nargs=5, default=EXPORT_HEADER)
    data_file.add_argument("--date-pattern", default=SOURCE_DATE_FORMAT)
    data_file.add_argument("--out", required=True)

    refresh = sub.add_parser("refresh", help="bring stored daily summaries up to date with the readings")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--readings", help="readings table; default: merge the tables' lines and store")
    refresh.add_argument("--summary", required=True)

    search = sub.add_parser("search", help="search a stored readings table")
    search.add_argument("--readings", required=True)
    search.add_argument("--meters", nargs="+")
    for name in ("first-date", "last-date", "lowest-kwh", "highest-kwh"):
        search.add_argument(f"--{name}")
    for name in ("first-daypart", "last-daypart"):
        search.add_argument(f"--{name}", type=int)
    search.add_argument("--out", required=True)

    query = sub.add_parser("query", help="run one report over the tables and write its rows")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    args = parser.parse_args(argv)
    spark = _session(args)
    if args.command == "search":
        names = ["meters", "first_date", "last_date", "first_daypart", "last_daypart", "lowest_kwh", "highest_kwh"]
        found = search_readings(jobs.read_readings_table(spark, args.readings), **{n: getattr(args, n) for n in names})
        found.write.mode("overwrite").parquet(args.out)
        return
    m = MeterInputs(spark, args.tables, getattr(args, "readings", None) if args.command in ("data-file", "refresh") else None)

    if args.command == "ingest":
        jobs.create_readings_table(spark, m.tables.meter_readings, args.readings)
        print(json.dumps(jobs.ingest_files(spark, args.files, args.readings, args.quarantine).__dict__))
    elif args.command == "report":
        readings = jobs.read_readings_table(spark, args.readings) if args.readings else m.readings
        if args.summary:
            jobs.create_summary_table(spark, m.tables.daily_summary, args.summary)
        run, pairs = jobs.run_usage_report, m.pairs
        if args.allowlist:
            run, pairs = jobs.run_selected_report, select_meters(m.pairs, m.tables.meter_allowlist, args.allowlist)
        run(
            spark, readings, pairs, m.weather_days, args.anchor, args.export, args.count, args.increment,
            summary_path=args.summary,
        )
    elif args.command == "data-file":
        report = usage_report(m.readings, m.pairs, m.weather_days, args.anchor, args.count)
        write_usage_lines(export_fields(report), args.out, args.header, args.date_pattern)
    elif args.command == "refresh":
        print(json.dumps({"restated": jobs.refresh_summary_table(spark, m.readings, args.summary).count()}))
    elif args.command == "backfill":
        anchors = [a.strip() for a in args.anchors.split(",") if a.strip()]
        jobs.run_usage_report_backfill(spark, m.readings, m.pairs, m.weather_days, anchors, args.export, args.count)
    else:
        df = getattr(queries, args.name)(spark, args.tables)
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))


if __name__ == "__main__":
    main()
