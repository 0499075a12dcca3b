"""Edge cases of the interval-line rules (every line is invented for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rows import lines_df
from wattline.functions.parsing import parse_mdy_date, trim_ascii
from wattline.operators import intervals

CASES = [
    ("1,2/29/2012, 0:00, 0:15,0.5,A,extra", None),
    ("1,2/29/2012, 0:00, 0:15,,A", "bad_kwh"),
    ("1,,2/29/2012, 0:00, 0:15,0.5,A", "bad_date"),
    ("1,2/29/2012", "too_few_fields"),
    ("", "too_few_fields"),
    ("ESIID,USAGE_DATE,USAGE_START_TIME,USAGE_END_TIME,USAGE_KWH,ESTIMATED_ACTUAL", "bad_date"),
    ("1,2/29/2012, 25:00, 0:15,0.5,A", "bad_time"),
    ("1,2/29/2012, 0:00, 0:15,n/a,A", "bad_kwh"),
    ("1,02/29/2012,00:00,00:15,0.5,A", None),
    (",2/29/2012, 0:00, 0:15,0.5,A", "bad_esiid"),
    ("1,2/30/2012, 0:00, 0:15,0.5,A", "bad_date"),
    ("1,2/29/2012, 0:60, 0:15,0.5,A", "bad_time"),
    ("1,2/29/2012, 0:00, 0:15,-0.5,A", None),
    ("1,2/29/2012, 0:00, 0:15,0.1234567,A", "bad_kwh"),
    ("1,2/29/2012,\u00a00:00, 0:15,0.5,A", "bad_time"),  # a no-break space is not trimmed
    ("\ufeff1,2/29/2012, 0:00, 0:15,0.5,A\r", None),  # byte-order mark and carriage return
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = intervals.parse_interval_lines(lines_df(spark, [c[0] for c in CASES]))
    return {r.line_id: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reject_reason(parsed, i):
    assert parsed[i + 1].reject_reason == CASES[i][1]


def test_accepted_fields(parsed):
    padded = parsed[9]
    assert padded.usage_date == dt.date(2012, 2, 29)
    assert padded.start_ts == dt.datetime(2012, 2, 29, 0, 0)
    assert padded.usage_kwh == Decimal("0.5")
    bom = parsed[16]
    assert bom.esiid == "1" and bom.flag == "A" and bom.read_flag == "actual"


def test_flags_are_exact(spark):
    flags = ["A", "E", "a", " A", "e", "X", "M", ""]
    texts = [f"1,1/1/2024, 0:{15 * (i % 4):02d}, 0:15,1.0,{f}" for i, f in enumerate(flags)]
    got = [r.read_flag for r in intervals.parse_interval_lines(lines_df(spark, texts)).orderBy("line_id").collect()]
    assert got == ["actual", "estimated"] + ["other"] * 6


def test_skip_empty_restores_shifting(spark):
    df = intervals.parse_interval_lines(lines_df(spark, ["1,,2/29/2012, 0:00, 0:15,0.5,A"]), skip_empty=True)
    assert df.collect()[0].reject_reason is None


def test_dates_and_blanks_are_read_without_date_patterns(spark, capsys):
    texts = ["1/2/2024", "\t02/29/2024 ", "2/30/2024", "13/1/2024", "0/1/2024", "1/1/0000", "1/2/24", "\u00a01/2/2024", "1/2/2024\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    dates = rows.select("i", parse_mdy_date(trim_ascii(F.col("t"))).alias("d"))
    assert {r.i: str(r.d) for r in dates.collect() if r.d} == {0: "2024-01-02", 1: "2024-02-29"}
    dates.explain()
    assert "M/d/yyyy" not in capsys.readouterr().out
