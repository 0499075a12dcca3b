"""Laws of the keyed tables: reloads change nothing, split loads equal one load, other rows survive."""

from __future__ import annotations

import datetime as dt

from rows import lines_df, summary_df
from wattline.operators import intervals, readings, summary
from wattline.plans import jobs
from wattline.sources.stores import current_partitions, read_or_empty, table_exists

# Invented meter lines over two days; the second file corrects one interval.
DAY1 = [
    "70400000000000001,1/5/2024, 0:00, 0:15,0.100,A",
    "70400000000000001,1/5/2024, 0:15, 0:30,0.200,E",
    "70400000000000002,1/5/2024, 0:00, 0:15,1.000,A",
    "bad line",
]
DAY2 = [
    "70400000000000001,1/5/2024, 0:15, 0:30,0.250,A",
    "70400000000000001,1/6/2024, 0:00, 0:15,0.300,A",
]


def _batches(spark):
    first = lines_df(spark, DAY1, "a.csv", dt.datetime(2024, 1, 6, 1, 0), first_id=1)
    second = lines_df(spark, DAY2, "b.csv", dt.datetime(2024, 1, 7, 1, 0), first_id=100)
    return first, second


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_split_loads_equal_one_load_and_reload_is_idempotent(spark, scratch):
    first, second = _batches(spark)
    one = f"{scratch}/one"
    jobs.ingest_lines(spark, first.unionByName(second), one, f"{scratch}/q1")
    split = f"{scratch}/split"
    jobs.ingest_lines(spark, first, split, f"{scratch}/q2")
    jobs.ingest_lines(spark, second, split, f"{scratch}/q2")
    jobs.ingest_lines(spark, second, split, f"{scratch}/q2")
    assert _rows(jobs.read_readings_table(spark, one)) == _rows(jobs.read_readings_table(spark, split))
    corrected = jobs.read_readings_table(spark, split).where("daypart = 1").collect()[0]
    assert str(corrected.usage_kwh) == "0.250000" and corrected.read_flag == "actual"


def test_out_of_order_batches_converge(spark, scratch):
    first, second = _batches(spark)
    jobs.ingest_lines(spark, second, f"{scratch}/t", f"{scratch}/q")
    jobs.ingest_lines(spark, first, f"{scratch}/t", f"{scratch}/q")
    expected = readings.upsert_readings(
        readings.read_readings_store(spark.createDataFrame([], "esiid string, usage_date_time string, usage_date string, usage_start_time string, usage_end_time string, usage_kwh string, estimated_actual string")),
        intervals.parse_lines(first.unionByName(second)),
    )
    assert _rows(jobs.read_readings_table(spark, f"{scratch}/t")) == _rows(expected)


def test_only_touched_partitions_are_rewritten(spark, scratch):
    first, second = _batches(spark)
    table = f"{scratch}/t"
    jobs.ingest_lines(spark, first, table, f"{scratch}/q")
    before = current_partitions(spark, table)
    jobs.ingest_lines(spark, lines_df(spark, [DAY2[1]], "c.csv", dt.datetime(2024, 1, 8), 500), table, f"{scratch}/q")
    after = current_partitions(spark, table)
    assert after["usage_date=2024-01-05"] == before["usage_date=2024-01-05"] and len(after) == 2
    assert jobs.read_readings_table(spark, table).count() == 4


def test_quarantine_holds_each_rejected_line_once(spark, scratch):
    first, _ = _batches(spark)
    for _ in range(2):
        jobs.ingest_lines(spark, first, f"{scratch}/t", f"{scratch}/q")
    q = read_or_empty(spark, f"{scratch}/q", jobs.QUARANTINE_SCHEMA).collect()
    assert [(r.line_id, r.reject_reason) for r in q] == [(4, "too_few_fields")]


def test_ledger_loads_each_file_once(spark, scratch):
    first, second = _batches(spark)
    lines = first.unionByName(second)
    args = (f"{scratch}/t", f"{scratch}/q", f"{scratch}/ledger")
    assert jobs.ingest_new_files(spark, lines, *args, max_files=1).lines_read == 4
    assert jobs.ingest_new_files(spark, lines, *args).lines_read == 2
    assert jobs.ingest_new_files(spark, lines, *args) is None
    assert spark.read.parquet(f"{scratch}/ledger").count() == 2


def test_summary_rows_are_replaced_whole(spark, scratch):
    stored = summary_df(
        spark,
        [
            ("70400000000000001", "2024/01/05", "2", "1.5", "61", "300000001"),
            ("70400000000000001", "2024/01/06", "1", "2", "-999", "300000001"),
        ],
    )
    table = f"{scratch}/summary"
    assert jobs.create_summary_table(spark, stored, table)
    assert not jobs.create_summary_table(spark, stored, table)
    batch = spark.createDataFrame(
        [("70400000000000001", dt.date(2024, 1, 5), 7, None, None, 300000001, "line")],
        "esiid string, period_date date, date_key int, usage decimal(18,3), avg_temp decimal(5,1), account_id bigint, source string",
    )
    for _ in range(2):
        jobs.replace_summary_rows(spark, batch, table)
    got = {r.period_date.day: r for r in jobs.read_summary_table(spark, table).collect()}
    assert got[5].date_key == 7 and got[5].avg_temp is None and got[5].source == "line"
    assert got[6].date_key == 1 and got[6].source == "store"
    assert table_exists(spark, table)


def test_weather_merge_updates_only_temperature_and_reruns_cleanly(spark, scratch):
    stored = summary_df(spark, [("m1", "2024/01/05", "2", "1.5", "-999", "300000001")])
    table = f"{scratch}/summary"
    jobs.create_summary_table(spark, stored, table)
    weather = spark.createDataFrame(
        [("m1", dt.date(2024, 1, 5), 61.5), ("m1", dt.date(2024, 1, 6), 63.0), ("m2", dt.date(2024, 1, 5), None)],
        "esiid string, period_date date, avg_temp double",
    )
    jobs.merge_weather_into_table(spark, weather, table)
    first = _rows(jobs.read_summary_table(spark, table))
    jobs.merge_weather_into_table(spark, weather, table)
    assert _rows(jobs.read_summary_table(spark, table)) == first
    got = {r.period_date.day: r for r in jobs.read_summary_table(spark, table).collect()}
    assert got[5].usage is not None and float(got[5].avg_temp) == 61.5 and got[5].source == "updated"
    assert got[6].usage is None and got[6].source == "inserted"
    assert summary.SUMMARY_COLUMNS[0] == "esiid"


def test_reports_from_the_stored_table_equal_the_raw_merge(spark, data_dir, scratch):
    from wattline.operators import report
    from wattline.plans.inputs import MeterInputs

    root = f"{data_dir}/sf0.001"
    raw = MeterInputs(spark, root)
    table = f"{scratch}/readings"
    jobs.create_readings_table(spark, raw.tables.meter_readings, table)
    jobs.ingest_lines(spark, raw.tables.interval_lines, table, f"{scratch}/q")
    stored = MeterInputs(spark, root, readings_table=table)
    from_table = report.usage_report(stored.readings, stored.pairs, stored.weather_days, "2024-03-01")
    from_raw = report.usage_report(raw.readings, raw.pairs, raw.weather_days, "2024-03-01")
    assert _rows(from_table) == _rows(from_raw)
    plan = from_table._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(usage_date" in plan and "2024-01-01" in plan
