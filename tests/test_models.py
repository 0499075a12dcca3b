"""Weather models, clusters, forecasts, change points and sketches against direct computations."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.operators import approx, profiles
from wattline.plans import queries as q
from wattline.plans.inputs import MeterInputs


def _usage_temp(spark, rows):
    return spark.createDataFrame(
        [(m, dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(str(u)), Decimal(str(t)), 96) for m, i, u, t in rows],
        "esiid string, usage_date date, usage decimal(28,6), avg_temp decimal(5,1), intervals bigint",
    )


def _synthetic(seed=3):
    """Invented meters: a heating-and-cooling meter with balance 65 and a flat one."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(60):
        t = float(np.round(rng.uniform(30, 95) * 2) / 2)
        u = 10 + 0.8 * max(t - 65, 0) + 0.5 * max(65 - t, 0) + rng.normal(0, 0.3)
        rows.append(("hvac", i, round(u, 6), t))
        rows.append(("flat", i, 5.0, t))
    return rows


def _brute_force(days):
    best = None
    for b in range(50, 81):
        x = np.array([[1.0, max(t - b, 0.0), max(b - t, 0.0)] for _, t in days])
        y = np.array([u for u, _ in days])
        if np.linalg.matrix_rank(x) < 3:
            continue
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        sse = float(((x @ beta - y) ** 2).sum())
        if best is None or sse < best[1] - 1e-9:
            best = (b, sse, beta)
    return best


def test_sketches_within_their_bounds(spark, data_dir):
    m = MeterInputs(spark, f"{data_dir}/sf0.01")
    accepted = m.parsed_lines.where("reject_reason IS NULL")
    exact = {r.usage_date: r.n for r in accepted.groupBy("usage_date").agg(F.count_distinct("esiid").alias("n")).collect()}
    est = {r.usage_date: r.meters_estimate for r in approx.approx_distinct_meters_per_day(m.parsed_lines).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    totals = {}
    for r in m.daily.select("usage_date", "usage").collect():
        totals.setdefault(r.usage_date, []).append(r.usage)
    for r in approx.approx_daily_usage_quantiles(m.daily).collect():
        values = sorted(totals[r.usage_date])
        n = len(values)
        assert r.meters == n
        for qv, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.ceil((qv - 0.01) * n), 1), n)
            hi = min(max(math.ceil((qv + 0.01) * n), 1), n)
            assert got in values[lo - 1 : hi]

    counts = {r.esiid: r.c for r in accepted.groupBy("esiid").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    heavy = {r.esiid: r.share_estimate for r in approx.approx_heavy_meters(m.parsed_lines).collect()}
    for esiid, c in counts.items():
        if c / total >= 0.01:
            assert esiid in heavy
    for esiid, share in heavy.items():
        assert counts[esiid] / total >= 0.009 and abs(share - counts[esiid] / total) <= 0.001


def test_clusters_cover_every_day_with_energy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clusters = q.load_profile_clusters(spark, root, k=3)
    energy = F.aggregate("profile", F.lit(0.0), lambda a, x: a + F.coalesce(x.cast("double"), F.lit(0.0)))
    days = q.meter_day_profile(spark, root).where(energy > 0)
    assert clusters.count() == days.count()
    assert clusters.where("partial").count() == days.where("present < 90").count() > 0
    assert {r.cluster for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2}


def test_forecast_features_use_no_invented_values(spark):
    first = dt.date(2024, 1, 1)
    days = [("a", first + dt.timedelta(days=i), 10.0 + i, 96) for i in range(3)] + [("a", first + dt.timedelta(days=3), 1.0, 10)]
    daily = spark.createDataFrame([*days, ("b", first, 5.0, 96)], "esiid string, usage_date date, usage double, intervals long")
    weather = spark.createDataFrame([("a", first, 50.0), ("b", first, None)], "esiid string, period_date date, avg_temp double")
    rows = {r.esiid: r for r in profiles.forecast_features(daily, weather).collect()}
    # The last day of "a" is partial: the previous day and last week's weekday take the mean of 10, 11 and 12.
    assert (rows["a"].usage_date, rows["a"].prev_day, rows["a"].same_day_last_week, rows["a"].temp) == (dt.date(2024, 1, 5), 11.0, 11.0, 50.0)
    assert (rows["b"].prev_day, rows["b"].same_day_last_week, rows["b"].temp) == (5.0, 5.0, None)


def test_forecast_beats_a_flat_guess_on_held_out_days(spark, data_dir):
    m = MeterInputs(spark, f"{data_dir}/sf0.1")
    cutoff = "2024-04-15"
    model = profiles.fit_usage_model(m.daily, m.weather_days, before=cutoff)
    feats = profiles._daily_features(m.daily, m.weather_days).dropna(subset=profiles.FORECAST_FEATURES)
    held = feats.where(F.col("usage_date") >= F.lit(cutoff).cast("date"))
    from pyspark.ml.feature import VectorAssembler

    pred = model.transform(VectorAssembler(inputCols=profiles.FORECAST_FEATURES, outputCol="features").transform(held))
    model_error = pred.select(F.avg(F.abs(F.col("prediction") - F.col("usage")))).collect()[0][0]
    train_mean = feats.where(F.col("usage_date") < F.lit(cutoff).cast("date")).agg(F.avg("usage")).collect()[0][0]
    flat = held.select(F.avg(F.abs(F.col("usage") - F.lit(train_mean)))).collect()[0][0]
    assert model_error < flat


def test_change_point_found_on_a_level_shift(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    rows = [("m1", d, 10.0 + (0.2 if i % 2 else -0.2) + (15.0 if i >= 30 else 0.0)) for i, d in enumerate(days)]
    daily = spark.createDataFrame(rows, "esiid string, usage_date date, usage double")
    got = profiles.usage_change_points(daily).collect()
    assert [r.change_date for r in got] == [days[30]]
