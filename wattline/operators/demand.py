"""Demand at the times that matter: shares of the system's monthly peak and reductions during events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.lookback import _as_date, _check
from wattline.operators.usage import SUM_TYPE, kwh_or_zero


def monthly_system_peaks(readings: DataFrame) -> DataFrame:
    """Each month's quarter-hour with the highest energy of all meters; the earliest one wins ties."""
    load = readings.groupBy("usage_date", "daypart").agg(F.sum(kwh_or_zero()).cast(SUM_TYPE).alias("total_kwh"))
    order = F.struct("total_kwh", -F.unix_date("usage_date"), -F.col("daypart"))
    peak = F.max_by(F.struct(F.col("usage_date").alias("peak_date"), F.col("daypart").alias("peak_daypart"), "total_kwh"), order)
    return load.groupBy(F.trunc("usage_date", "month").alias("month_start")).agg(peak.alias("p")).select("month_start", "p.*")


def coincident_peak_share(readings: DataFrame) -> DataFrame:
    """Per month and meter, the meter's part in the system's highest quarter-hour.

    Every meter with a reading in the month is listed, with 0 if it has none at the peak. ``share`` is NULL
    when the system's energy there is not positive. The peaks are one row per calendar month, so they are broadcast.
    """
    month = F.trunc("usage_date", "month").alias("month_start")
    dated = readings.select("esiid", "usage_date", "daypart", "usage_kwh", month)
    at_peak = (F.col("usage_date") == F.col("peak_date")) & (F.col("daypart") == F.col("peak_daypart"))
    shared = (
        dated.join(F.broadcast(monthly_system_peaks(readings)), "month_start")
        .groupBy("month_start", "esiid", "peak_date", "peak_daypart", "total_kwh")
        .agg(F.sum(F.when(at_peak, kwh_or_zero()).otherwise(F.lit(0))).cast(SUM_TYPE).alias("kwh"))
    )
    share = F.when(F.col("total_kwh") > 0, F.col("kwh").cast("double") / F.col("total_kwh").cast("double"))
    return shared.select("month_start", "esiid", "peak_date", "peak_daypart", "kwh", share.alias("share"))


def curtailment_result(
    readings: DataFrame, pairs: DataFrame, event_date: str | dt.date, first_daypart: int, last_daypart: int, count: int = 4
) -> DataFrame:
    """Per roster pair, how far usage during an event fell below the same weekday and hours of ``count`` weeks before.

    The baseline divides by ``count``, so a week without readings counts as zero. ``reduction_kwh`` is NULL when the event or
    every earlier week lacks readings, since missing data is no saving, and negative when the meter used more.
    """
    _check(count, 7)
    event = _as_date(event_date)
    weeks = [event - dt.timedelta(days=7 * k) for k in range(1, count + 1)]
    during = F.col("usage_date") == F.lit(event)

    def energy(rows):
        return F.coalesce(F.sum(F.when(rows, kwh_or_zero())), F.lit(0)).cast(SUM_TYPE)

    measured = (
        readings.where(F.col("usage_date").isin([event, *weeks]) & F.col("daypart").between(first_daypart, last_daypart))
        .groupBy("esiid")
        .agg(
            energy(during).alias("event_kwh"),
            F.count_if(during).alias("event_intervals"),
            energy(~during).alias("earlier_kwh"),
            F.count_distinct(F.when(~during, F.col("usage_date"))).cast("int").alias("baseline_weeks"),
        )
    )
    joined = pairs.select("esiid", "account_id").join(measured, "esiid", "left").na.fill(0)
    baseline = (F.col("earlier_kwh") / F.lit(count)).cast("decimal(28,8)")
    result = joined.select("esiid", "account_id", "event_kwh", "event_intervals", baseline.alias("baseline_kwh"), "baseline_weeks")
    reduction = (F.col("baseline_kwh") - F.col("event_kwh")).cast("decimal(29,8)")
    return result.withColumn("reduction_kwh", F.when((F.col("event_intervals") > 0) & (F.col("baseline_weeks") > 0), reduction))


# Reference SQL (DuckDB dialect) for the tests.
def _over_readings(select: str) -> str:
    from wattline.operators.readings import READINGS_CTES
    from wattline.operators.roster import ROSTER_PAIRS_CTE

    return READINGS_CTES + ",\n" + ROSTER_PAIRS_CTE + "\n" + select


COINCIDENT_PEAK_SHARE_SQL = _over_readings(
    """, system_load AS (
  SELECT usage_date, daypart, sum(coalesce(usage_kwh, 0)) AS total_kwh FROM readings GROUP BY ALL),
peaks AS (
  SELECT date_trunc('month', usage_date)::DATE AS month_start, usage_date AS peak_date, daypart AS peak_daypart, total_kwh
  FROM system_load
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', usage_date) ORDER BY total_kwh DESC, usage_date, daypart) = 1)
SELECT p.month_start, r.esiid, p.peak_date, p.peak_daypart,
       coalesce(sum(r.usage_kwh) FILTER (WHERE r.usage_date = p.peak_date AND r.daypart = p.peak_daypart), 0) AS kwh,
       CASE WHEN p.total_kwh > 0 THEN
         coalesce(sum(r.usage_kwh) FILTER (WHERE r.usage_date = p.peak_date AND r.daypart = p.peak_daypart), 0)::DOUBLE / p.total_kwh::DOUBLE END AS share
FROM readings r JOIN peaks p ON p.month_start = date_trunc('month', r.usage_date)
GROUP BY p.month_start, r.esiid, p.peak_date, p.peak_daypart, p.total_kwh"""
)

CURTAILMENT_RESULT_SQL = _over_readings(
    """, measured AS (
  SELECT esiid, usage_date, sum(coalesce(usage_kwh, 0)) AS kwh, count(*) AS intervals
  FROM readings
  WHERE daypart BETWEEN 64 AND 79
    AND usage_date IN (DATE '2024-03-01', DATE '2024-02-23', DATE '2024-02-16', DATE '2024-02-09', DATE '2024-02-02')
  GROUP BY ALL),
event AS (SELECT * FROM measured WHERE usage_date = DATE '2024-03-01'),
earlier AS (SELECT esiid, sum(kwh) AS kwh, count(*) AS weeks FROM measured WHERE usage_date < DATE '2024-03-01' GROUP BY esiid)
SELECT p.esiid, p.account_id, coalesce(e.kwh, 0) AS event_kwh, coalesce(e.intervals, 0) AS event_intervals,
       CAST(coalesce(b.kwh, 0) AS DECIMAL(28,8)) * 0.25 AS baseline_kwh, coalesce(b.weeks, 0) AS baseline_weeks,
       CAST(b.kwh AS DECIMAL(28,8)) * 0.25 - e.kwh AS reduction_kwh
FROM pairs p LEFT JOIN event e ON e.esiid = p.esiid LEFT JOIN earlier b ON b.esiid = p.esiid"""
)
