"""Run detection against a direct scan, across midnight and the skipped clock-change hour."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wattline.operators import quality

READING_SCHEMA = "esiid string, start_ts timestamp_ntz, usage_date date, daypart int, usage_kwh decimal(18,6)"


def _readings():
    """Invented readings: zeros over midnight, a stuck value over the skipped hour, a gap."""
    rows = []

    def add(meter, start, values):
        ts = start
        for v in values:
            if ts.date() == dt.date(2024, 3, 10) and ts.hour == 2:
                ts += dt.timedelta(hours=1)
            rows.append((meter, ts, ts.date(), (ts.hour * 60 + ts.minute) // 15, None if v is None else Decimal(v)))
            ts += dt.timedelta(minutes=15)

    add("m1", dt.datetime(2024, 1, 1, 22, 0), ["1"] * 4 + ["0"] * 10 + ["2"])
    add("m2", dt.datetime(2024, 3, 10, 0, 0), ["3.5"] * 14 + ["4"])
    add("m3", dt.datetime(2024, 1, 2, 0, 0), ["0"] * 5 + [None] + ["0"] * 9)
    return rows


def _brute_force(rows, member, same_value, min_len):
    runs = []
    by_meter = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        by_meter.setdefault(r[0], []).append(r)
    for meter, rs in by_meter.items():
        current = []
        for r in rs:
            prev = current[-1] if current else None
            ok = member(r[4])
            if ok and prev is not None and r[1] - prev[1] == dt.timedelta(minutes=15) and (not same_value or prev[4] == r[4]):
                current.append(r)
                continue
            if len(current) >= min_len:
                runs.append((meter, current[0][1], current[-1][1], len(current)))
            current = [r] if ok else []
        if len(current) >= min_len:
            runs.append((meter, current[0][1], current[-1][1], len(current)))
    return sorted(runs)


def test_runs_match_a_direct_scan_in_a_daylight_saving_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        rows = _readings()
        df = spark.createDataFrame(rows, READING_SCHEMA)
        zero = sorted((r.esiid, r.run_start, r.run_end, r.intervals) for r in quality.zero_usage_runs(df, 8).collect())
        assert zero == _brute_force(rows, lambda v: v == 0, False, 8)
        assert zero == [("m1", dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 2, 1, 15), 10), ("m3", dt.datetime(2024, 1, 2, 1, 30), dt.datetime(2024, 1, 2, 3, 30), 9)]
        stuck = sorted(
            (r.esiid, r.run_start, r.run_end, r.intervals) for r in quality.stuck_meter_runs(df, 4).collect()
        )
        assert stuck == _brute_force(rows, lambda v: v is not None and v != 0, True, 4)
        assert ("m2", dt.datetime(2024, 3, 10, 0, 0), dt.datetime(2024, 3, 10, 1, 45), 8) in stuck
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
