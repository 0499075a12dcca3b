"""Curtailment, peak shares, pilot savings and the gapless series, worked out by hand on invented readings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from wattline.operators import demand, pilots, series

SHAPE = "esiid string, start_ts timestamp_ntz, usage_date date, daypart int, usage_kwh decimal(18,6)"


def readings_df(spark, rows):
    """Readings from (meter, date, daypart, kWh)."""
    start = lambda day, part: dt.datetime.combine(dt.date.fromisoformat(day), dt.time()) + dt.timedelta(minutes=15 * part)
    data = [(m, start(day, part), dt.date.fromisoformat(day), part, None if kwh is None else Decimal(str(kwh))) for m, day, part, kwh in rows]
    return spark.createDataFrame(data, SHAPE)


def test_curtailment_counts_missing_weeks_as_zero_but_missing_data_as_no_saving(spark):
    rows = [
        ("saved", "2024-03-01", 64, 1), ("saved", "2024-02-23", 64, 3), ("saved", "2024-02-16", 79, 5), ("saved", "2024-02-16", 80, 99),
        ("more", "2024-03-01", 70, 2), ("more", "2024-02-02", 70, 4), ("more", "2024-01-26", 70, 99),
        ("silent", "2024-02-23", 64, 8), ("new", "2024-03-01", 64, 8), ("null", "2024-03-01", 64, None), ("null", "2024-02-09", 64, 4),
    ]
    pairs = spark.createDataFrame([(m, 1) for m in ("saved", "more", "silent", "new", "null", "absent")] + [("saved", 2)], "esiid string, account_id long")
    found = {(r.esiid, r.account_id): r for r in demand.curtailment_result(readings_df(spark, rows), pairs, "2024-03-01", 64, 79).collect()}
    values = {k[0]: (float(r.event_kwh), r.event_intervals, float(r.baseline_kwh), r.baseline_weeks, r.reduction_kwh and float(r.reduction_kwh)) for k, r in found.items()}
    assert values == {
        "saved": (1, 1, 2, 2, 1), "more": (2, 1, 1, 1, -1), "silent": (0, 0, 2, 1, None),
        "new": (8, 1, 0, 0, None), "null": (0, 1, 1, 1, 1), "absent": (0, 0, 0, 0, None),
    }
    assert len(found) == 7 and found["saved", 1][2:] == found["saved", 2][2:]


def test_peak_shares_add_up_and_ties_go_to_the_earliest(spark):
    rows = [
        ("a", "2024-01-03", 70, 3), ("b", "2024-01-03", 70, 1), ("a", "2024-01-02", 71, 4), ("a", "2024-01-02", 72, 4), ("b", "2024-01-02", 71, None),
        ("c", "2024-01-09", 5, 1), ("a", "2024-02-01", 0, -2), ("b", "2024-02-01", 0, 1), ("b", "2024-02-02", 0, -3),
    ]
    found = demand.coincident_peak_share(readings_df(spark, rows)).collect()
    january = {r.esiid: (r.peak_date.day, r.peak_daypart, float(r.kwh), r.share) for r in found if r.month_start.month == 1}
    assert january == {"a": (2, 71, 4, 1), "b": (2, 71, 0, 0), "c": (2, 71, 0, 0)}
    assert {(r.esiid, r.peak_date.day, r.share) for r in found if r.month_start.month == 2} == {("a", 1, None), ("b", 1, None)}


def test_estimates_use_read_values_in_the_order_of_methods(spark):
    rows = [("m", f"2024-01-{day:02}", 40, 1 + day / 100) for day in (1, 8, 29)]
    rows += [("m", "2024-01-15", 40, 90), ("m", "2024-01-22", 40, -1), ("m", "2024-01-10", 41, 2), ("m", "2024-02-20", 42, 2), ("m", "2024-01-20", 40, None)]
    found = {(r.usage_date.isoformat()[5:], r.daypart): (r.method, r.usage_kwh) for r in series.complete_interval_series(readings_df(spark, rows), "2024-01-01", "2024-01-31").collect()}
    assert len(found) == 29 * 96  # to the last good day inside the range
    assert found["01-08", 40] == ("read", pytest.approx(1.08))
    assert found["01-15", 40] == ("look_back", pytest.approx((1.08 + 1.01) / 2))  # the spike itself is not used
    assert found["01-22", 40] == ("look_back", pytest.approx((1.08 + 1.01) / 2))  # nor the estimate of the 15th
    assert found["01-09", 40] == ("daypart", pytest.approx((1.01 + 1.08 + 1.29) / 3))
    assert found["01-17", 41] == ("look_back", 2) and found["01-03", 41] == ("daypart", 2) and found["01-17", 42] == ("none", None)


def test_skipped_hour_appears_only_where_it_was_read(spark):
    rows = [("m", "2024-03-09", 0, 1), ("m", "2024-03-10", 9, 1), ("m", "2024-03-11", 0, 1)]
    found = series.complete_interval_series(readings_df(spark, rows), "2024-03-01", "2024-03-31").where("usage_date = '2024-03-10'")
    assert {r.daypart for r in found.collect()} == set(range(96)) - {8, 10, 11}
    assert series.skipped_dayparts(dt.date(2025, 1, 1), dt.date(2025, 12, 31), "Europe/Berlin") == [(dt.date(2025, 3, 30), p) for p in range(8, 12)]


def test_pilot_savings_follow_the_most_similar_meters_outside_all_pilots(spark, monkeypatch):
    """Every meter has the same kWh all day: one value before the start and one from it on."""
    meters = {"p1": (1, 0.5), "p2": (9, 9), "p3": (1, 1), "c1": (1.25, 1.25), "c2": (1.5, 0.75), "c3": (0.75, 2.5), "c4": (50, 50), "other": (1, 7), "zero": (0, 5)}
    rows = [(m, f"2024-03-0{day}", 4 * hour + day, kwh[day > 1]) for m, kwh in meters.items() for day in (1, 2) for hour in range(24)]
    rows = [r for r in rows if r[:3] != ("p3", "2024-03-02", 42)]  # lacks an hour
    named = lambda *ids: spark.createDataFrame([(i,) for i in ids], "esiid string")
    listed = named("p1", "p2", "p3", "p4")
    monkeypatch.setattr(pilots, "BLOCK_METERS", 1)
    saved = pilots.pilot_savings(readings_df(spark, rows), listed, named("p1", "p2", "p3", "p4", "other"), "2024-03-02", 1, 3).collect()
    found = {r.esiid: (r.controls, *(pytest.approx(v) for v in r[2:])) for r in saved}
    assert set(found) == {"p1", "p2"} and found["p1"][0] == ["c1", "c3", "c2"] and found["p2"][0] == ["c2", "c1", "c3"]
    expected = 96 * (1.25 + 0.75 + 2.5) / (1.25 + 1.5 + 0.75)
    assert (96, 48, expected, expected - 48) == found["p1"][1:]
    out = pilots.meters_left_out(listed, spark.createDataFrame(saved)).collect()
    assert {r.esiid for r in out} == {"p3", "p4"}
