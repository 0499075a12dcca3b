"""Usage after it was published: report files, restatements, refreshed summaries. All rows are invented."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from rows import empty_store, lines_df, roster_df, summary_df, weather_df

from wattline.operators import intervals, readings, restatements, roster
from wattline.plans import jobs
from wattline.plans.inputs import MeterInputs
from wattline.plans.queries import search_stored_readings
from wattline.sources.export import write_usage_lines
from wattline.operators.report import export_fields, usage_report

A, B = "70400000000000001", "70400000000000002"
HEADER = "DateKey, PeriodDate, Usage, AvgTemp, AccountID"


@pytest.fixture(scope="module")
def inputs(spark):
    """Two meters on accounts 10 and 9; text order would put account 10 first."""
    lines = lines_df(spark, [f"{A},1/5/2024, 0:00, 0:15,1.5,A", f"{A},1/6/2024, 0:00, 0:15,2.25,A", f"{B},1/6/2024, 0:00, 0:15,0.1234,E"])
    merged = readings.upsert_readings(readings.read_readings_store(empty_store(spark)), intervals.parse_lines(lines))
    weather = roster.read_weather(weather_df(spark, [(A, 10, "2024/01/06", "61.5")]))
    return merged, roster.roster_pairs(roster_df(spark, [(A, 10), (B, 9)])), weather


def file_lines(path):
    """Lines of a written file whose parts follow each other by name."""
    return [line for part in sorted(glob.glob(f"{path}/part-*")) for line in open(part, encoding="utf-8").read().splitlines()]


REPORT_LINES = [
    "2, 2024/01/05, 0, -999, 9", "1, 2024/01/06, 0.123, -999, 9", "2, 2024/01/05, 1.5, -999, 10", "1, 2024/01/06, 2.25, 61.5, 10",
]


def test_every_usage_report_writes_exactly_five_columns(spark, scratch, inputs):
    merged, pairs, weather = inputs
    jobs.run_usage_report(spark, merged, pairs, weather, "2024-01-07", f"{scratch}/one", 2)
    jobs.run_selected_report(spark, merged, pairs, weather, "2024-01-07", f"{scratch}/selected", 2)
    jobs.run_usage_report_backfill(spark, merged, pairs, weather, ["2024-01-07", "2024-01-06"], f"{scratch}/many", 2)
    for path in ("one", "selected", "many/anchor=2024-01-07"):
        lines = file_lines(f"{scratch}/{path}")
        assert lines[0] == HEADER and [line for line in lines if line != HEADER] == REPORT_LINES


def test_data_file_is_ordered_and_replaced(spark, scratch, inputs):
    fields = export_fields(usage_report(*inputs, "2024-01-07", 2))
    write_usage_lines(fields.unionByName(fields), f"{scratch}/f")
    numbered = write_usage_lines(fields, f"{scratch}/f").orderBy("line_no").collect()
    expected = [HEADER] + [line.replace("2024/01/0", "1/").replace("1/5", "1/5/2024").replace("1/6", "1/6/2024") for line in REPORT_LINES]
    assert file_lines(f"{scratch}/f") == expected and [tuple(r) for r in numbered] == list(enumerate(expected, 1))
    names = ["Step", "Day", "kWh", "Temp", "Account"]
    write_usage_lines(fields, f"{scratch}/g", names, "dd.MM.yy")
    assert file_lines(f"{scratch}/g")[:2] == ["Step, Day, kWh, Temp, Account", "2, 05.01.24, 0, -999, 9"]


def test_restatements_compare_what_was_known_with_what_is(spark):
    early = lines_df(spark, [f"{A},1/30/2024, 0:00, 0:15,1.000,E", f"{A},1/31/2024, 0:00, 0:15,2.000,A"], "a.csv", dt.datetime(2024, 1, 31, 23, 59))
    late = lines_df(
        spark,
        [
            f"{A},1/30/2024, 0:00, 0:15,1.500,A",  # revised
            f"{A},1/31/2024, 0:00, 0:15,2.000,A",  # sent again with the same value
            f"{A},1/29/2024, 0:00, 0:15,3.000,A",  # arrived only after the report
            f"{A},1/28/2024, 0:00, 0:15,0.0004,A",  # too small to show
        ],
        "b.csv",
        dt.datetime(2024, 2, 1, 0, 0),
        50,
    )
    rows = readings.line_table_rows(intervals.parse_lines(early.unionByName(late)))
    pairs = spark.createDataFrame([(A, 1), (A, 2), (B, 3)], "esiid string, account_id long")
    found = restatements.report_restatements(rows, pairs, ["2024-02-01", "2024-02-02", "2024-03-01"], 30)
    issued = {(r.anchor_date.isoformat(), r.account_id, r.date_key): (str(r.issued_usage), str(r.current_usage), str(r.difference)) for r in found.collect()}
    assert issued == {
        ("2024-02-01", account, key): values
        for account in (1, 2)
        for key, values in ((2, ("1.000", "1.500", "0.500")), (3, ("0.000", "3.000", "3.000")))
    }
    weekly = restatements.report_restatements(rows, pairs, ["2024-02-06"], 2, 7)  # 30 January and 23 January
    assert weekly.count() == 0


def test_refresh_changes_only_stale_usage_and_only_once(spark, scratch, inputs):
    stored = summary_df(
        spark,
        [
            (A, "2024/01/05", "2", "1.5", "61", "10"),  # agrees
            (A, "2024/01/06", "1", "9", "62", "10"),  # stale
            (B, "2024/01/05", "2", "7", "-999", "9"),  # no readings that day
            (B, "2024/01/06", None, None, "60", None),  # sparse
        ],
    )
    jobs.create_summary_table(spark, stored, f"{scratch}/s")
    before = {(r.esiid, r.period_date): r for r in jobs.read_summary_table(spark, f"{scratch}/s").collect()}
    restated = jobs.refresh_summary_table(spark, inputs[0], f"{scratch}/s").collect()
    day = dt.date(2024, 1, 6)
    assert [(r.esiid, r.period_date, r.usage, r.previous_usage) for r in restated] == [(A, day, Decimal("2.250"), Decimal("9.000"))]
    after = {(r.esiid, r.period_date): r for r in jobs.read_summary_table(spark, f"{scratch}/s").collect()}
    changed = after.pop((A, day))
    assert (changed.date_key, changed.usage, str(changed.avg_temp), changed.account_id) == (1, Decimal("2.250"), "62.0", 10)
    assert before.pop((A, day)) and after == before
    assert jobs.refresh_summary_table(spark, inputs[0], f"{scratch}/s").count() == 0


def test_search_without_conditions_returns_the_whole_store(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert search_stored_readings(spark, root).count() == MeterInputs(spark, root).store_readings.count()
