"""The readings are merged with one shuffle, and later steps per meter-day reuse it."""

from __future__ import annotations

import re

import numpy as np
import pytest

from rows import empty_store, lines_df
from wattline import session
from wattline.operators import intervals, profiles, quality, readings, search, usage
from wattline.plans import jobs
from wattline.plans.inputs import MeterInputs
from wattline.sources import stores


@pytest.fixture
def merged(spark):
    lines = lines_df(spark, [f"m{i},1/{1 + i}/2024, 0:15, 0:30,1.5{i},A" for i in range(5)])
    return readings.upsert_readings(readings.read_readings_store(empty_store(spark)), intervals.parse_lines(lines))


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "report", [usage.daily_usage, search.min_daypart, search.max_daypart, search.daily_peak_and_base, usage.interval_completeness]
)
def test_reports_per_meter_day_shuffle_only_for_the_merge(merged, report, capsys):
    def exchanges(df):
        return plan(df, capsys).count("Exchange hashpartitioning")

    assert exchanges(report(merged)) == exchanges(merged) > 0


def test_day_profile_does_not_search_the_day_for_every_slot(merged, capsys):
    assert "element_at" not in plan(usage.meter_day_profile(merged), capsys)
    profile = usage.meter_day_profile(merged).where("esiid = 'm3'").first().profile
    assert len(profile) == 96 and [(i, float(v)) for i, v in enumerate(profile) if v is not None] == [(1, 1.53)]


def test_runs_sort_the_readings_in_one_direction(merged, capsys):
    text = plan(quality.stuck_meter_runs(merged), capsys)
    assert "Window" in text and not re.search(r"start_ts#\d+ DESC", text)


def test_nearest_centre_compares_only_known_slots(spark):
    centres = np.array([[0.5, 0.5, 0.0, 0.0], [0.1, 0.2, 0.3, 0.4]])
    days = [("full", [0.5, 0.5, 0.0, 0.0]), ("partial", [None, 0.4, 0.6, None])]
    shapes = spark.createDataFrame([(m, s, None in s) for m, s in days], "esiid string, shape array<double>, partial boolean")
    shapes = shapes.selectExpr("*", "date'2024-01-01' AS usage_date")
    found = {r.esiid: (r.cluster, round(r.distance, 9), r.peak_slot, r.partial) for r in profiles.nearest_centres(shapes, centres).collect()}
    assert found == {"full": (0, 0.0, 0, False), "partial": (1, 0.0, 3, True)}


def test_stored_and_new_readings_share_one_shuffle(spark, capsys):
    store = spark.createDataFrame(
        [
            ("m1", "01/02/2024 0:15", "1/2/2024", "0:15", "0:30", "7", "A"),
            ("m1", "1/2/2024 0:15", "1/2/2024", "0:15", "0:30", "8", "A"),
            ("m1", "1/2/2024 00:30", "1/2/2024", "0:30", "0:45", "9", "A"),
            ("m1", "1/02/2024 0:30", "1/2/2024", "0:30", "0:45", "10", "A"),
            ("m1", "1/2/2024 0:45", "1/2/2024", "0:45", "1:00", "11", "A"),
        ],
        empty_store(spark).schema,
    )
    current = readings.current_readings(store, intervals.parse_lines(lines_df(spark, ["m1,1/2/2024, 0:45, 1:00,1.5,A"])))
    assert plan(current, capsys).count("Exchange") == 1
    assert {(r.daypart, float(r.usage_kwh), r.source) for r in current.collect()} == {(1, 8.0, "store"), (2, 10.0, "store"), (3, 1.5, "line")}


def test_many_readings_are_merged_in_parts_that_are_not_joined_again(spark, data_dir, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_PARTITION", 10)
    assert "REPARTITION_BY_NUM" in plan(search.min_daypart(MeterInputs(spark, f"{data_dir}/sf0.001").readings), capsys)


def test_parsed_lines_are_removed_after_use(spark):
    with jobs.parsed_once(lines_df(spark, ["m1,1/2/2024, 0:15, 0:30,1.5,A", "junk"])) as parsed:
        (folder,) = {path.rsplit("/", 1)[0] for path in parsed.inputFiles()}
        assert sorted((r.esiid or "", r.line or "") for r in parsed.collect()) == [("", "junk"), ("m1", "")]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def test_new_files_are_chosen_without_shuffling_their_lines(spark, tmp_path, monkeypatch, capsys):
    chosen = []
    monkeypatch.setattr(jobs, "ingest_lines", lambda spark, batch, *paths: chosen.append(batch))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.ingest_new_files(spark, lines_df(spark, ["m1,1/2/2024, 0:15, 0:30,1.5,A"]), *[f"{tmp_path}/{name}" for name in "tql"])
        text = plan(chosen[0], capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_table_of_stored_readings_takes_one_shuffle_and_keeps_the_preferred_spelling(spark, tmp_path, monkeypatch, capsys):
    written = []
    write = stores.write_version
    monkeypatch.setattr(stores, "write_version", lambda df, *rest, **more: (written.append(df), write(df, *rest, **more)))
    texts = [("01/02/2024 0:15", "7"), ("1/2/2024 0:15", "8"), ("1/2/2024 00:30", "9"), ("1/02/2024 0:30", "10")]
    store = spark.createDataFrame(
        [("m1", key, "1/2/2024", key.split()[1], "0:45", kwh, "E") for key, kwh in texts], empty_store(spark).schema
    )
    jobs.create_readings_table(spark, store, f"{tmp_path}/readings")
    assert plan(written[0], capsys).count("Exchange") == 1
    found = {(r.daypart, float(r.usage_kwh), r.read_flag) for r in jobs.read_readings_table(spark, f"{tmp_path}/readings").collect()}
    assert found == {(1, 8.0, "estimated"), (2, 10.0, "estimated")}


def test_merged_readings_are_sorted_once_for_merge_and_files(spark, tmp_path, monkeypatch, capsys):
    written = []
    write = stores.write_version
    monkeypatch.setattr(stores, "write_version", lambda df, *rest, **more: (written.append(df), write(df, *rest, **more)))
    jobs.ingest_lines(spark, lines_df(spark, ["m1,1/2/2024, 0:15, 0:30,1.5,A"]), f"{tmp_path}/readings", f"{tmp_path}/quarantine")
    assert plan(written[-1].sortWithinPartitions("usage_date", "esiid", "start_ts"), capsys).count("Sort [") == 1


@pytest.mark.parametrize("report", [search.daily_peak_and_base, search.max_daypart, usage.interval_completeness])
def test_the_daypart_is_not_shuffled(spark, data_dir, report, capsys):
    after, before = plan(report(MeterInputs(spark, f"{data_dir}/sf0.001").readings), capsys).split("Exchange", 1)
    assert "AS daypart" in after and "AS daypart" not in before
