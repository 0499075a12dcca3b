"""The usage export for a hand-worked case, byte for byte (meter ids and values are invented)."""

from __future__ import annotations

import glob

from rows import empty_store, lines_df, roster_df, weather_df
from wattline.operators import intervals, readings, roster
from wattline.plans import jobs

GOLDEN_LINES = [
    "00000000000000001,2/27/2012, 0:00, 0:15,0.250,A",
    "00000000000000001,2/27/2012, 0:15, 0:30,0.250,E",
    "00000000000000001,2/29/2012, 9:45, 10:00,1.000,A",
    "00000000000000001,2/29/2012, 10:00, 10:15,9.999,E",
    "00000000000000001,2/29/2012, 10:00, 10:15,29.000,A",
    "00000000000000001,2/29/2012, 23:45, 0:00,0.240,X",
    "00000000000000001,3/1/2012, 0:00, 0:15,5.000,A",
    "00000000000000002,2/29/2012, 0:00, 0:15,2.000,A",
]

GOLDEN_EXPORT = (
    "DateKey, PeriodDate, Usage, AvgTemp, AccountID\n"
    "3, 2012/02/27, 0.5, 61.5, 111222333\n"
    "2, 2012/02/28, 0, -999, 111222333\n"
    "1, 2012/02/29, 30.24, 85, 111222333\n"
)


def test_ingest_counts_and_export_bytes(spark, scratch):
    lines = lines_df(spark, GOLDEN_LINES)
    table, quarantine = f"{scratch}/readings", f"{scratch}/quarantine"
    report = jobs.ingest_lines(spark, lines, table, quarantine)
    assert (report.lines_read, report.actual, report.estimated, report.other) == (8, 5, 2, 1)
    stored = jobs.read_readings_table(spark, table)
    assert stored.count() == 7

    pairs = roster.roster_pairs(roster_df(spark, [("00000000000000001", 111222333)]))
    weather = roster.read_weather(
        weather_df(
            spark,
            [
                ("00000000000000001", 111222333, "2012/02/27", "61.5"),
                ("00000000000000001", 111222333, "2012/02/29", "85"),
                ("00000000000000001", 111222333, "2012/03/01", "70"),
            ],
        )
    )
    jobs.run_usage_report(spark, stored, pairs, weather, "2012-03-01", f"{scratch}/export", count=3, per_meter=True)
    files = glob.glob(f"{scratch}/export/account=111222333/meter=00000000000000001/*.csv")
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.read() == GOLDEN_EXPORT


def test_same_lines_from_an_empty_legacy_store(spark):
    merged = readings.upsert_readings(
        readings.read_readings_store(empty_store(spark)), intervals.parse_lines(lines_df(spark, GOLDEN_LINES))
    )
    row = merged.where("daypart = 40").collect()[0]
    assert str(row.usage_kwh) == "29.000000" and row.read_flag == "actual"


def test_export_reports_rows_and_cli_writes_a_report(spark, data_dir, scratch):
    from wattline import cli
    from wattline.operators.report import export_fields, usage_report
    from wattline.plans.inputs import MeterInputs
    from wattline.sources.export import write_usage_csv

    root = f"{data_dir}/sf0.001"
    m = MeterInputs(spark, root)
    report_df = usage_report(m.readings, m.pairs, m.weather_days, "2024-03-01", 7)
    assert write_usage_csv(export_fields(report_df), f"{scratch}/export") == report_df.count()

    cli.main(["--master", "local[2]", "query", "daily_usage", "--tables", root, "--out", f"{scratch}/daily"])
    assert spark.read.parquet(f"{scratch}/daily").count() == m.daily.count()


def test_cli_delivers_a_data_file_and_refreshes_summaries(spark, data_dir, scratch, capsys):
    from wattline import cli
    from wattline.plans import jobs
    from wattline.plans.inputs import MeterInputs

    root = f"{data_dir}/sf0.001"
    names = ["Step", "Day", "kWh", "Temp", "Account"]
    common = ["--master", "local[2]"]
    cli.main([*common, "data-file", "--tables", root, "--anchor", "2024-06-01", "--count", "2", "--out", f"{scratch}/file", "--header", *names])
    lines = spark.read.text(f"{scratch}/file").collect()
    assert ", ".join(names) in {r.value for r in lines} and len(lines) == 1 + 2 * MeterInputs(spark, root).pairs.count()
    jobs.create_summary_table(spark, MeterInputs(spark, root).tables.daily_summary, f"{scratch}/summary")
    capsys.readouterr()
    for restated in (True, False):
        cli.main([*common, "refresh", "--tables", root, "--summary", f"{scratch}/summary"])
        assert ('{"restated": 0}' in capsys.readouterr().out) != restated
