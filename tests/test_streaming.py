"""Streaming loads: several micro-batches and a restart give the same tables as one batch load."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from oracle import compare
from rows import lines_df
from wattline.operators import intervals, readings, usage
from wattline.plans import jobs
from wattline.sources.stores import read_or_empty, versions
from wattline.streaming import ingest as stream
from wattline.streaming import queries as streams

# Invented lines; the late file (weeks after the usage day) corrects an interval.
EARLY = [
    "70400000000000001,1/5/2024, 0:00, 0:15,0.100,A",
    "70400000000000001,1/5/2024, 0:15, 0:30,0.200,E",
    "not a reading",
]
LATE = [
    "70400000000000001,1/5/2024, 0:15, 0:30,0.250,A",
    "70400000000000002,1/6/2024, 0:00, 0:15,1.000,a",
]
DAY_BEFORE = "70400000000000001,1/4/2024, 0:00, 0:15,7.000,A"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_waves_equal_batch_load(spark, scratch):
    early = lines_df(spark, EARLY, "a.csv", dt.datetime(2024, 1, 6, 1), 1)
    late = lines_df(spark, LATE, "b.csv", dt.datetime(2024, 2, 20, 1), 100)
    landing = f"{scratch}/landing"
    paths = {k: f"{scratch}/{k}" for k in ["readings", "quarantine", "totals", "arrivals", "late"]}
    for wave in (early, late):
        wave.coalesce(1).write.mode("append").parquet(landing)
        for q in (
            stream.start_stream_ingest(
                stream.read_line_stream(spark, landing, 1),
                paths["readings"],
                paths["quarantine"],
                f"{scratch}/cp/ingest",
                totals_path=paths["totals"],
            ),
            stream.start_arrival_counts(stream.read_line_stream(spark, landing, 1), paths["arrivals"], f"{scratch}/cp/a"),
            stream.start_late_arrivals(stream.read_line_stream(spark, landing, 1), paths["late"], f"{scratch}/cp/l"),
        ):
            q.awaitTermination()

    batch = f"{scratch}/batch"
    jobs.ingest_lines(spark, early.unionByName(late), batch, f"{scratch}/bq")
    streamed = jobs.read_readings_table(spark, paths["readings"])
    assert _rows(streamed) == _rows(jobs.read_readings_table(spark, batch))

    totals = read_or_empty(spark, paths["totals"], stream.DAILY_TOTALS_SCHEMA)
    assert _rows(totals) == _rows(usage.daily_usage(streamed))

    quarantined = read_or_empty(spark, paths["quarantine"], jobs.QUARANTINE_SCHEMA).select("line_id").collect()
    assert [r.line_id for r in quarantined] == [3]

    arrivals = {r.received_date: r for r in read_or_empty(spark, paths["arrivals"], stream.ARRIVAL_COUNTS_SCHEMA).collect()}
    assert arrivals[dt.date(2024, 1, 6)].lines == 3 and arrivals[dt.date(2024, 1, 6)].rejected == 1
    assert arrivals[dt.date(2024, 2, 20)].other == 1

    late_rows = stream.read_late_arrivals(spark, paths["late"]).collect()
    assert sorted((r.esiid, r.late_lines, r.max_lag) for r in late_rows) == [
        ("70400000000000001", 1, 46),
        ("70400000000000002", 1, 45),
    ]
    assert intervals.REJECT_REASONS[0] == "too_few_fields"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_ingest, readings.UPSERT_READINGS_SQL),
        (streams.stream_daily_usage, usage.DAILY_USAGE_SQL),
        (streams.stream_quarantine, intervals.QUARANTINE_LINES_SQL),
        (streams.stream_arrival_counts, stream.ARRIVAL_COUNTS_SQL),
        (streams.stream_late_arrivals, stream.LATE_ARRIVALS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_stream_reports_match_reference_sql(spark, data_dir, query, sql):
    root = f"{data_dir}/sf0.001"
    ok, message = compare(query(spark, root), root, sql)
    assert ok, message


def test_a_replayed_batch_leaves_late_counts_as_they_are(spark, scratch):
    lines_df(spark, LATE, "b.csv", dt.datetime(2024, 2, 20, 1), 100).coalesce(1).write.parquet(f"{scratch}/in")
    for run in ("first", "replay"):  # a new checkpoint makes the second run start again with the same batch number
        stream.start_late_arrivals(stream.read_line_stream(spark, f"{scratch}/in"), f"{scratch}/late", f"{scratch}/{run}").awaitTermination()
    assert sorted(r.late_lines for r in stream.read_late_arrivals(spark, f"{scratch}/late").collect()) == [1, 1]


def test_a_stream_removes_what_it_replaced_but_nothing_older(spark, scratch):
    day = "70400000000000001,1/5/2024, 0:{:02}, 0:30,{}.000,A"
    table = f"{scratch}/t"
    jobs.ingest_lines(spark, lines_df(spark, [day.format(0, 9), DAY_BEFORE], "old.csv", dt.datetime(2024, 1, 6), 900), table, f"{scratch}/q")
    older = sorted(os.listdir(f"{table}/{versions(spark, table)[0]}"))
    for i in range(6):
        lines_df(spark, [day.format(i % 4 * 15, i)], f"{i}.csv", dt.datetime(2024, 2, 1 + i), i).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    query = stream.start_stream_ingest(stream.read_line_stream(spark, f"{scratch}/in", 1), table, f"{scratch}/q", f"{scratch}/cp", keep_versions=2)
    query.awaitTermination()
    names = versions(spark, table)
    assert len(names) == 3 and sorted(os.listdir(f"{table}/{names[0]}")) == older
    stored = {(r.usage_date.day, r.daypart): int(r.usage_kwh) for r in jobs.read_readings_table(spark, table).collect()}
    assert stored == {(4, 0): 7, (5, 0): 4, (5, 1): 5, (5, 2): 2, (5, 3): 3}
