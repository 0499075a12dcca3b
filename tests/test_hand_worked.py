"""Expected results worked out by hand on a few invented rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F
from rows import lines_df, roster_df, weather_df

from wattline.functions.formatting import reading_key
from wattline.functions.parsing import parse_int
from wattline.operators import intervals, quality, report, roster, search, usage
from wattline.operators.report import export_fields
from wattline.plans import jobs
from wattline.sources.export import write_usage_csv

# One meter, two days; 1/6 has a correction of its second interval.
LINES = [
    "70400000000000001,1/5/2024, 0:00, 0:15,0.100,A",
    "70400000000000001,1/5/2024, 15:00, 15:15,0.400,E",
    "70400000000000001,1/5/2024, 6:00, 6:15,0.400,A",
    "70400000000000001,1/6/2024, 0:15, 0:30,2.000,A",
    "70400000000000001,1/6/2024, 0:15, 0:30,0.250,A",
]


def _readings(spark, scratch):
    jobs.ingest_lines(spark, lines_df(spark, LINES), f"{scratch}/r", f"{scratch}/q")
    return jobs.read_readings_table(spark, f"{scratch}/r")


def test_searches_rollups_and_daypart_extremes(spark, scratch):
    readings = _readings(spark, scratch)
    meter = "70400000000000001"
    assert {r.daypart for r in search.search_meter_day(readings, meter, "2024-01-05").collect()} == {0, 24, 60}
    assert [str(r.usage_kwh) for r in search.search_daypart(readings, meter, "2024-01-06", 1).collect()] == ["0.250000"]
    found = search.search_readings(readings, [meter], "2024-01-05", "2024-01-05", lowest_kwh="0.4", last_daypart=30).collect()
    assert [(r.daypart, str(r.usage_kwh)) for r in found] == [(24, "0.400000")]
    assert [r.max_daypart for r in search.max_daypart(readings).orderBy("usage_date").collect()] == [24, 1]  # the earlier of equals
    assert [str(r.usage) for r in usage.daily_usage(readings).orderBy("usage_date").collect()] == ["0.900000", "0.250000"]
    bands = usage.consumption_bands(readings).collect()
    assert [tuple(map(str, r[2:])) for r in bands] == [("0.400000", "0.400000", "0.350000")]
    plan = search.search_readings(readings, [meter], "2024-01-05")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(usage_date" in plan and "PushedFilters: [IsNotNull(esiid), EqualTo(esiid" in plan


def test_report_marks_unknown_temperature(spark, scratch):
    readings = _readings(spark, scratch)
    pairs = roster.roster_pairs(roster_df(spark, [("70400000000000001", 7), ("70400000000000002", 3)]))
    weather = roster.read_weather(weather_df(spark, [("70400000000000001", 7, "2024/01/06", "61.5")]))
    rows = report.usage_report(readings, pairs, weather, "2024-01-07", 2).orderBy("account_id", "date_key").collect()
    assert [(r.account_id, r.date_key, str(r.usage), str(r.avg_temp)) for r in rows] == [
        (3, 1, "0.000", "-999.0"), (3, 2, "0.000", "-999.0"), (7, 1, "0.250", "61.5"), (7, 2, "0.900", "-999.0"),
    ]
    anchors = report.usage_report_for_anchors(readings, pairs, weather, ["2024-01-07"], 2)
    assert {str(r.avg_temp) for r in anchors.collect()} == {"61.5", "-999.0"}
    assert [(r.position, r.account_id, r.esiid[-1]) for r in roster.order_roster(pairs).collect()] == [(1, 3, "2"), (2, 7, "1")]


def test_long_ids_and_reading_keys(spark):
    row = spark.range(1).select(
        parse_int(F.lit("9223372036854775807"), "bigint").alias("kept"), parse_int(F.lit("9223372036854775808"), "bigint").alias("over")
    ).first()
    assert (row.kept, row.over) == (9223372036854775807, None)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        skipped = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-31 02:15:00' AS t").select(reading_key(F.col("t")).alias("k")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert skipped.k == "3/31/2024 2:15"


def test_a_stop_before_publishing_leaves_the_table_whole(spark, scratch):
    first, second = lines_df(spark, LINES[:4], "a.csv"), lines_df(spark, LINES[4:], "b.csv", dt.datetime(2024, 1, 9), 50)
    table = f"{scratch}/t"
    jobs.ingest_lines(spark, first, table, f"{scratch}/q")
    before = sorted(map(tuple, jobs.read_readings_table(spark, table).collect()))
    jobs.ingest_lines(spark, second, table, f"{scratch}/q")
    newest = max(os.listdir(table))
    os.remove(f"{table}/{newest}/_SUCCESS")  # as if the run had stopped before its last step
    assert sorted(map(tuple, jobs.read_readings_table(spark, table).collect())) == before
    jobs.ingest_lines(spark, second, table, f"{scratch}/q")
    jobs.ingest_lines(spark, first.unionByName(second), f"{scratch}/one", f"{scratch}/q1")
    assert sorted(map(tuple, jobs.read_readings_table(spark, table).collect())) == sorted(
        map(tuple, jobs.read_readings_table(spark, f"{scratch}/one").collect())
    )


def test_anchor_exports_replace_whole_anchors(spark, scratch):
    rows = [(a, f"m{i}", i, dt.date(2024, 1, 2), 1, Decimal("1.5"), None) for a in ("x", "y") for i in range(30)]
    shape = "anchor string, esiid string, account_id long, period_date date, date_key int, usage decimal(18,3), avg_temp decimal(5,1)"
    fields = export_fields(spark.createDataFrame(rows, shape), extra=["anchor"])
    names = ["Step", "Day", "kWh", "Temp", "Account"]
    options = {"group_cols": ["anchor"], "per_meter": False, "header": names, "date_pattern": "dd.MM.yyyy", "name_meter": True}
    assert write_usage_csv(fields, f"{scratch}/e", **options) == 60
    write_usage_csv(fields.where("anchor = 'x' AND esiid <> 'm2'"), f"{scratch}/e", **options)
    read = spark.read.option("header", True).option("sep", ", ").csv(f"{scratch}/e")
    assert read.columns == ["Meter", *names, "anchor"] and {r.Day for r in read.collect()} == {"02.01.2024"}
    counts = {(r.anchor, r.Meter) for r in read.collect()}
    assert len(counts) == 59 and ("x", "m2") not in counts
    assert len([f for f in os.listdir(f"{scratch}/e/anchor=y") if f.endswith(".csv")]) < 10


def test_short_runs_inside_a_day_end_there(spark):
    start = dt.datetime(2024, 1, 1)
    values = [5, 5, 1, 2, 2, 3] + [7] * 12 + [1, 4, 4]
    rows = [("m", start.date(), start + dt.timedelta(minutes=15 * i), Decimal(v)) for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows, "esiid string, usage_date date, start_ts timestamp_ntz, usage_kwh decimal(18,6)")
    assert [(r.intervals, int(r.usage_kwh)) for r in quality.stuck_meter_runs(readings, 12).collect()] == [(12, 7)]
    assert intervals.REJECT_REASONS


def test_export_manifest_reads_the_files_and_names_missing_ones(spark, scratch):
    day = dt.date(2024, 1, 2)
    rows = [
        ("01", day, 1, Decimal("1.5"), None, 9),
        ("01", dt.date(2024, 1, 3), None, None, Decimal("60"), None),  # a sparse row has no account
        ("02", day, 1, Decimal("2"), None, 5),
    ]
    shape = "esiid string, period_date date, date_key int, usage decimal(18,3), avg_temp decimal(5,1), account_id long"
    pairs = spark.createDataFrame([("01", 9), ("02", 5)], "esiid string, account_id long")
    stored = report.export_stored_rows(spark.createDataFrame(rows, shape), pairs, "2024-01-01", "2024-01-31")
    write_usage_csv(stored.where("esiid = '01'"), f"{scratch}/e", by_account=False)
    found = jobs.write_export_manifest(spark, f"{scratch}/e", stored, f"{scratch}/m").orderBy("esiid").collect()
    assert [tuple(r) for r in found] == [("01", [9], 2, day, dt.date(2024, 1, 3), 2, True), ("02", [], 0, None, None, 1, False)]
